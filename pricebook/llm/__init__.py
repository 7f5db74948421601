"""Operators that prepare text corpora and embeddings for language-model training.

Each module holds one operator on DataFrames and a query function
``(spark, landing_dir) -> DataFrame`` that applies it to the whole of its table.
"""
