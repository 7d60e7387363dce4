"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Temporary work folders of local sessions without the setting, by application;
# Spark does not allow the setting itself to change while a session runs.
_CHOSEN: dict[str, str] = {}

# The column that tells the records of an input apart.
ROW_ID = "_row"


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Outputs, streaming progress and cut lineage all go below it, so every
    executor can reach them.  Only a local-mode session without the setting
    gets a fresh temporary folder of its own; a cluster without it is an error,
    since a machine-local folder would not survive the loss of that machine.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or _CHOSEN.get(spark.sparkContext.applicationId)
    configured = configured or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="cartwheel-")
    _CHOSEN[spark.sparkContext.applicationId] = local
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below :func:`work_dir` for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: the RDD checkpoint folder follows the setting."""
    folder = work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only when ``df`` provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Above the bound the frame is
    returned unhinted, so Spark plans a shuffle join (with adaptive skew
    splitting) instead of shipping an unbounded table to every executor.
    """
    rows = df.limit(max_rows + 1).agg(F.count(F.lit(1))).first()[0]
    return F.broadcast(df) if rows <= max_rows else df


def numbered(df: DataFrame) -> DataFrame:
    """Number the rows of an input in ``_row``.

    To be called on what a scan returns, before any shuffle: the order of rows
    after a shuffle can change when a task runs again, and with it their numbers.
    """
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def row_id(df: DataFrame):
    """The number that :func:`numbered` gave a row, or else one by its position now."""
    return F.col(ROW_ID) if ROW_ID in df.columns else F.monotonically_increasing_id()


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the cluster's cores).

    CPU-heavy row work such as JSON parsing runs one task per input split,
    and a small table stored as one row group is a single split.  Only when
    the input has fewer partitions than that are its rows hash-partitioned on
    their position in the input; a large input read in many splits is
    returned untouched, with no shuffle.  Hashing the position balances the
    tasks even when many rows are identical copies (hashing the content would
    send every copy to one task) and, unlike a round-robin, needs no sort of
    the rows to stay deterministic when a task is retried.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, row_id(df))
