"""Operators that turn crawled text into training data for language models.

Each module holds one operator that works on a DataFrame; ``jobs`` applies them
to stored tables. Nothing else in the library imports this subpackage.
"""
