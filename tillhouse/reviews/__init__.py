"""Shopper reviews: complaint detection and summaries."""
