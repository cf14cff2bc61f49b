"""Operators that prepare a text corpus for training language models.

Each operator is a function from DataFrames to a DataFrame, and ``queries`` applies them to stored
tables. The rest of the library does not depend on this package.
"""
