"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface on DataFrames, and a
query that applies it to a whole table with production parameters.
"""
