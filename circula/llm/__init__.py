"""Preparing text corpora for language models: cleaning, deduplication, mixing, encoding, storage.

Each module holds one operator on DataFrames and a job of `(spark, location)`
that applies it to the tables in the folder `location`.
"""
