"""Preparation of language-model training data: cleaning, de-duplication, tokens, archives and search.

Each module holds one operator that takes DataFrames and returns DataFrames or
writes files; ``jobs`` applies them to the tables of a data folder. Nothing
outside this package imports it.
"""
