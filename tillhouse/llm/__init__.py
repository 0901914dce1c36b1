"""Operators that turn a raw text corpus into training data for language models.

The package builds on the library's general helpers, and nothing else in the library depends on it.
"""
