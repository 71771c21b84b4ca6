"""Continuous loads as Structured Streaming queries with ``foreachBatch`` upserts."""
