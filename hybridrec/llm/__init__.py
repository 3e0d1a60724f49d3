"""Preparation of training text on Spark: cleaning, deduplication, scoring, tokenizing and packing.

Every module holds one operator on DataFrames and the job that applies it to
a folder of tables. The rest of the library doesn't depend on this package.
"""
