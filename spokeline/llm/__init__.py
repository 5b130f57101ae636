"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to the
corpus tables in a folder. Nothing else in the library imports this package.
"""
