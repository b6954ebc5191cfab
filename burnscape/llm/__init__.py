"""Operators that turn raw web pages and documents into language-model training data.

Each module holds one operator on DataFrames; ``jobs`` applies them to the stored
tables.  Nothing else in the library imports this package.
"""
