"""Preparation of text corpora for training language models.

Each module holds one operator as functions over DataFrames; ``jobs`` runs them over the tables
of a data folder. Nothing else in the library imports this package.
"""
