"""Operators that turn raw documents, pages and conversations into training data.

Nothing else in the library imports this package. See ``README.md`` in this folder for usage.
"""
