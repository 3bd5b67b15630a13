"""Preparation of text corpora for training language models: filtering, deduplication, encoding.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies the
operators to the tables of a folder.
"""
