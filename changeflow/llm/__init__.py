"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of documents or web pages;
`queries` applies them to stored tables.
"""
