"""Session helpers: spreading single-split inputs, bounded broadcasts and the work folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwheel.session import broadcast_if_small, fresh_dir, spread, work_dir


def test_spread_balances_identical_copies(spark):
    copies = spark.range(4000).select(F.lit("same row").alias("text")).coalesce(1)
    spread_out = spread(copies, min_partitions=8)
    sizes = [r["count"] for r in spread_out.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 4000 * 0.05


def test_spread_leaves_many_splits_alone(spark):
    many = spark.range(100).repartition(16)
    assert spread(many, min_partitions=8) is many


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(10)
    hinted = broadcast_if_small(small, 10)._jdf.queryExecution().analyzed().toString()
    plain = broadcast_if_small(small, 9)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in hinted.lower() and "broadcast" not in plain.lower()


def test_work_folder_follows_the_setting(spark):
    assert work_dir(spark) == (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()).rstrip("/")
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(work_dir(spark))
