"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames and one job that applies it to a table of
a catalog folder. A job takes ``(spark, folder)`` and returns a DataFrame.
"""
