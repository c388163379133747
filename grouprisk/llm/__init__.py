"""Preparation of language-model training corpora: de-duplication, filtering, mixing, packing.

Operators take a table of documents (an id column and a text column) and return DataFrames.
"""
