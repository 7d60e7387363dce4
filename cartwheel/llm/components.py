"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import fresh_dir


#: The last rounds have few links left; up to this number one task takes them, without shuffles.
ONE_TASK_LINKS = 10_000


#: The folder of intermediate tables that :func:`settled` deletes, while it runs.
_SCRATCH: ContextVar[str | None] = ContextVar("scratch", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    What follows starts from the files: nothing before them is computed again,
    neither for a second use nor after an executor is lost.
    """
    spark = df.sparkSession
    scratch = _SCRATCH.get()
    folder = f"{scratch}/{name}-{uuid.uuid4().hex[:12]}" if scratch else fresh_dir(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def settled(spark: SparkSession, name: str, make: Callable[[], DataFrame]) -> DataFrame:
    """Store what ``make`` returns, then delete all tables that it stored on the way."""
    scratch = fresh_dir(spark, f"{name}-steps")
    outer = _SCRATCH.set(scratch)
    try:
        result = make()
        _SCRATCH.reset(outer)
        return stored(result, name)
    finally:
        if _SCRATCH.get() == scratch:
            _SCRATCH.reset(outer)
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``, both long) with its component.

    Returns ``node`` and ``component``, the smallest node that it reaches.
    Nodes without links are not in the input and have no row.  Links may repeat
    or point either way; those with a null end, or from a node to itself, are
    ignored.

    Every round sends each node to the neighbour that comes first in some order,
    and merges it into that one.  Odd rounds order the nodes by themselves, which
    merges links to a common smallest node at once.  Even rounds draw a new order,
    which leaves a constant share of the nodes, however long the chains are.  No
    step gathers the neighbours of a node.
    """
    # Both directions from one row, so that the links are computed once.
    either = links.where("a <> b").select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("way"))
    left = stored(either.select("way.*").distinct(), "links")
    merged: list[DataFrame] = []
    seed = 0
    while rest := left.count():
        seed += 1
        together = (lambda df: df.coalesce(1)) if rest <= ONE_TASK_LINKS else (lambda df: df)
        left = together(left)
        order = lambda node: F.struct(F.lit(0).cast("long") if seed % 2 else F.xxhash64(node, F.lit(seed)), node)
        nearest = left.groupBy("a").agg(F.min(order(F.col("b"))).alias("first"))
        into = F.when(F.col("first") < order(F.col("a")), F.col("first.b")).otherwise(F.col("a"))
        step = stored(nearest.select(F.col("a").alias("node"), into.alias("into")), "merged")
        merged.append(step)
        step = together(step)
        ends = left.join(step.select(F.col("node").alias("a"), F.col("into").alias("x")), "a")
        ends = ends.join(step.select(F.col("node").alias("b"), F.col("into").alias("y")), "b")
        left = stored(ends.where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
    if not merged:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    root = merged[-1]
    for step in reversed(merged[:-1]):
        onward = root.select(F.col("node").alias("into"), F.col("into").alias("root"))
        root = step.join(onward, "into", "left").select("node", F.coalesce("root", "into").alias("into"))
    least = root.groupBy("into").agg(F.min("node").alias("component"))
    return root.join(least, "into").select("node", "component")
