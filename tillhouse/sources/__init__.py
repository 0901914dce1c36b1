"""Readers for the retail chain's tables and file formats, and the warehouse that jobs write to."""
