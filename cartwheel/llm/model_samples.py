"""Training rows of the text classifiers, all of them, in parts that one task can hold.

A model is fitted on every part by itself, and the mean of the parts' weights is the
model: every document that may be learnt from takes part, no task holds more than one
part, and only weights reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no classifier may learn from.

    A document without an id is never held out; it has no label either.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def in_parts(rows: DataFrame, total: int, size: int) -> DataFrame:
    """``rows``, of which ``total`` exist, with ``part``: about ``size`` rows each, always the same ones."""
    parts = max(-(-total // size), 1)
    return rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
