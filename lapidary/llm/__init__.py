"""Operators that turn a table of raw documents into language-model training data.

Each module holds one operator: a function from DataFrames to a DataFrame,
and the job that applies it to the ``documents`` table of a folder.
"""
