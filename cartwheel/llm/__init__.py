"""Operators that prepare text corpora for training language models.

Each module holds one operator as plain functions on DataFrames; ``jobs`` has
one runnable job per operator taking ``(spark, folder)``.  Nothing outside this
subpackage imports it.
"""
