"""Operators that prepare text corpora for language-model training.

Each operator takes DataFrames and column names and returns a DataFrame; `queries` applies
them to the tables under a folder. Nothing else in the library imports this package.
"""
