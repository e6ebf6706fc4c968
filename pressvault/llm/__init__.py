"""Operators that turn a text corpus into training data: filtering, deduplication, mixing, tokenising and packing.

Documents are DataFrames with an integer `doc_id` column and a string `text` column. Nothing else in the library
depends on this package.
"""
