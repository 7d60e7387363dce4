"""File sources and sinks: Parquet, JSON Lines and CSV."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ITEM_SCHEMA = StructType(
    [
        StructField("category", StringType()),
        StructField("price", DoubleType()),
        StructField("major_category", StringType()),
        StructField("id", LongType()),
    ]
)

ORDER_SCHEMA = StructType(
    [
        StructField("items", ArrayType(ITEM_SCHEMA)),
        StructField("payment_method", StringType()),
        StructField("payment_status", StringType()),
        StructField("purchase_date", StringType()),
        StructField("item_count", IntegerType()),
    ]
)


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``folder/name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file, folder or glob; a bad path fails before any job runs."""
    return spark.read.parquet(path)


def scan_parquet_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read every ``*.parquet`` file at any depth below ``root``, ignoring other files."""
    return (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.parquet")
        .parquet(root)
    )


def read_orders_jsonl(spark: SparkSession, paths) -> DataFrame:
    """Concatenate JSON Lines order shards, keeping repeated lines.

    The explicit schema saves an inference pass; a malformed line or a missing
    shard fails the job rather than being skipped.
    """
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.schema(ORDER_SCHEMA).option("mode", "FAILFAST").json(list(paths))


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path`` as they arrive.

    A folder is watched as a whole.  A single file is streamed through its
    folder with a name filter, since file streams need a folder to watch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def register_view(df: DataFrame, name: str = "user_behavior") -> None:
    """Expose ``df`` to ``spark.sql`` under ``name``."""
    df.createOrReplaceTempView(name)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet dataset, replacing earlier output at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write nested rows as UTF-8 JSON Lines, keeping null fields as ``null``."""
    df.write.mode(mode).option("ignoreNullFields", False).option("encoding", "UTF-8").json(path)


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a result table as CSV with a header row, replacing earlier output.

    ``single_file`` folds the rows into one part file; use it only for small
    results such as rule tables.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)
