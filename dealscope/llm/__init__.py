"""Operators for preparing text corpora for language-model training.

Each module holds one operator over DataFrames of documents, web pages or
conversations, and the named query that applies it to the stored tables.
Columns of the input that an operator does not use never clash with its own:
it selects what it needs first.
"""
