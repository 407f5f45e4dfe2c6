"""Preparation of text corpora for training language models.

Each module holds one operator that works on a DataFrame of any size;
``jobs`` applies the operators to the stored tables. Operators on single
texts are column functions, so rows keep all their other columns, repeated
rows stay repeated and null ids stay null.
"""
