"""Operators that turn a raw text corpus into training data for language models.

Each module implements one DataFrame operator, and `queries` applies them to a directory of tables. Nothing else in
the library depends on this package.

Operators process each text in full, regardless of length, so memory usage scales with the longest text.
"""
