"""Operators that prepare text corpora for language-model training.

Each operator takes DataFrames and returns one, keyed by the id column of its
input. It selects the columns it needs first, so further columns of any name
pass by without harm. Python code inside tasks works on Arrow batches with
numpy; Spark partitions, shuffles and joins everything between.
"""
