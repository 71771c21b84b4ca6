"""Keyed-table operators: merge, surrogate ids, cursors, quality checks, storage."""
