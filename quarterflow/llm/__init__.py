"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents, conversations or
vectors, and the query that applies it to a folder of tables.
"""
