"""Warehouse layers as DataFrame plans: staging, detail, marts and reports."""
