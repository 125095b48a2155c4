"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame with
general parameters, and a query function ``(spark, data_dir)`` that applies it
to the stored tables.
"""
