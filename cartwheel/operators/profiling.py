"""Profiling: schema, samples, summary statistics and null profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from cartwheel.operators.cleaning import REQUIRED, share


def schema_report(df: DataFrame) -> DataFrame:
    """``position, column_name, data_type, nullable`` for each column, in table order."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean"
    )


def count_rows(df: DataFrame) -> DataFrame:
    """One row with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in scan order, or in ``order_by`` order when given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def _stack(stats: DataFrame, fields: list[tuple[str, list[str]]], names: list[str]) -> DataFrame:
    """Turn one wide statistics row into one row per column."""
    entries = [
        F.struct(F.lit(pos).alias("pos"), F.lit(col).alias("column_name"), *[F.col(f"{pos}_{n}").alias(n) for n in names])
        for pos, (col, _) in enumerate(fields)
    ]
    return stats.select(F.explode(F.array(*entries)).alias("s")).select("s.*").drop("pos")


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: ``column_name, null_count, null_share, total_rows``; one scan.

    NaN and empty strings are values, not nulls.
    """
    columns = columns or df.columns
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"{i}_null_count") for i, c in enumerate(columns)],
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"{i}_null_count").alias("null_count")) for i, c in enumerate(columns)
    ]
    stacked = stats.select("_rows", F.explode(F.array(*entries)).alias("s"))
    return stacked.select(
        "s.column_name",
        "s.null_count",
        share(F.col("s.null_count"), F.col("_rows")).alias("null_share"),
        F.col("_rows").alias("total_rows"),
    )


def column_examples(df: DataFrame, columns: list[str] | None = None, n: int = 3, order_by: list[str] | None = None) -> DataFrame:
    """``n`` example values per column as text, nulls shown as ``NULL``."""
    columns = columns or REQUIRED
    rows = preview(df.select(*columns), n, order_by)
    numbered = rows.select(
        F.row_number().over(Window.orderBy(F.monotonically_increasing_id())).alias("example_no"), *columns
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c).cast("string"), F.lit("NULL")).alias("example"))
        for c in columns
    ]
    return numbered.select("example_no", F.explode(F.array(*entries)).alias("e")).select(
        "e.column_name", F.col("example_no").cast("int").alias("example_no"), "e.example"
    )


def describe_table(df: DataFrame) -> DataFrame:
    """Summary statistics per column except booleans, in one scan.

    Number columns get count, mean, sample standard deviation, min and max;
    text columns get count and least and greatest value in code-point order.
    """
    fields = [f for f in df.schema.fields if not isinstance(f.dataType, BooleanType)]
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        numeric = isinstance(f.dataType, NumericType)
        text = isinstance(f.dataType, StringType)
        aggs += [
            F.count(c).alias(f"{i}_count"),
            (F.avg(c) if numeric else F.lit(None)).cast("double").alias(f"{i}_mean"),
            (F.stddev_samp(c) if numeric else F.lit(None)).cast("double").alias(f"{i}_stddev"),
            (F.min(c) if numeric else F.lit(None)).cast("double").alias(f"{i}_min_number"),
            (F.max(c) if numeric else F.lit(None)).cast("double").alias(f"{i}_max_number"),
            (F.min(c) if text else F.lit(None)).cast("string").alias(f"{i}_min_text"),
            (F.max(c) if text else F.lit(None)).cast("string").alias(f"{i}_max_text"),
        ]
    stats = df.agg(*aggs)
    names = ["count", "mean", "stddev", "min_number", "max_number", "min_text", "max_text"]
    return _stack(stats, [(f.name, []) for f in fields], names)
