"""Helpers for controlling query execution: lineage truncation and partitioning."""
