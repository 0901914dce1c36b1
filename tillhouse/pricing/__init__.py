"""Pricing: head office price books, flyer offers, markdowns and store shelf prices."""
