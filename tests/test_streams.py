"""Streaming queries: stopped and restarted on saved progress, they end where the batch jobs do.

Each test splits a table into several files, streams half of them, stops,
adds the rest and restarts on the same output and progress folders.
"""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from compare import spark_rows
from cartwheel.operators.items import daily_category_counts
from cartwheel.operators.labels import Labels
from cartwheel.plans import analysis_jobs, cleaning_jobs, enrichment_jobs
from cartwheel.streaming import order_streams, record_streams


def split_table(spark, source: str, name: str, staging: str, parts: int, key: str | None = None) -> list[str]:
    df = spark.read.parquet(f"{source}/{name}.parquet")
    df = df.repartition(parts, key) if key else df.repartition(parts)
    df.write.parquet(f"{staging}/{name}")
    return sorted(glob.glob(f"{staging}/{name}/part-*.parquet"))


def stage(folder: str, name: str, files: list[str]) -> None:
    target = f"{folder}/{name}.parquet"
    os.makedirs(target, exist_ok=True)
    for f in files:
        shutil.copy(f, target)


@pytest.fixture
def workspace(tmp_path, sf001):
    folder = tmp_path / "tables"
    folder.mkdir()
    for small in ("label_names", "product_catalog", "category_map"):
        shutil.copy(f"{sf001}/{small}.parquet", folder / f"{small}.parquet")
    return str(folder), str(tmp_path / "staging"), str(tmp_path / "out")


def run_in_two_halves(spark, sf001, workspace, table, key, query, **kw):
    folder, staging, out = workspace
    files = split_table(spark, sf001, table, staging, 4, key)
    stage(folder, table, files[:2])
    query(spark, folder, output=out, files_per_batch=1, **kw)
    stage(folder, table, files[2:])
    return folder, query(spark, folder, output=out, files_per_batch=1, **kw)


def test_category_counts_stream_resumes(spark, sf001, workspace):
    folder, result = run_in_two_halves(spark, sf001, workspace, "enriched_orders", "shard", order_streams.category_counts_stream)
    assert spark_rows(result) == spark_rows(analysis_jobs.category_counts(spark, sf001))


def test_quarterly_counts_stream_resumes(spark, sf001, workspace):
    folder, result = run_in_two_halves(spark, sf001, workspace, "enriched_orders", None, order_streams.quarterly_counts_stream)
    assert spark_rows(result) == spark_rows(analysis_jobs.quarterly_category_counts(spark, sf001))


def test_daily_counts_stream_matches_batch(spark, sf001, workspace):
    folder, result = run_in_two_halves(spark, sf001, workspace, "enriched_orders", None, order_streams.daily_category_item_counts)
    orders = spark.read.parquet(f"{sf001}/enriched_orders.parquet")
    batch = daily_category_counts(orders, Labels(spark.read.parquet(f"{sf001}/label_names.parquet")))
    assert spark_rows(result) == spark_rows(batch.select("day", "category", "items", "orders"))


def test_records_cleaning_stream_emits_each_row_once(spark, sf001, workspace):
    folder, result = run_in_two_halves(spark, sf001, workspace, "user_records", None, record_streams.records_cleaning_stream)
    assert spark_rows(result) == spark_rows(cleaning_jobs.cleaning_chain(spark, sf001))


def test_enrichment_stream_orders_and_quarantine(spark, sf001, workspace):
    folder, result = run_in_two_halves(spark, sf001, workspace, "user_records", None, record_streams.enrichment_stream)
    batch = enrichment_jobs.order_enrichment(spark, sf001)
    assert spark_rows(result) == spark_rows(batch)
    quarantined = record_streams.quarantined(spark, workspace[2])
    rejects = enrichment_jobs.purchase_rejects(spark, sf001)
    assert spark_rows(quarantined) == spark_rows(rejects)


def test_row_digests_tell_rows_apart_as_grouping_does(spark):
    rows = [(1, "a", 0.0), (1, "a", -0.0), (1, "a", None), (1, None, 0.0), (None, "a", 0.0), (1, "", 0.0), (1, 'a","x":"', 0.0),
            (1, "a", float("nan")), (1, "a", float("nan")), (1, "a", 1e-300), (1, "NULL", 0.0)]
    df = spark.createDataFrame(rows, "id bigint, name string, income double")
    digests = df.withColumn("digest", record_streams.row_digest(df))
    assert digests.select("digest").distinct().count() == df.distinct().count() == len(rows) - 2


def test_product_lookup_is_prepared_once_for_all_batches(spark, sf001, workspace, monkeypatch):
    folder, staging, out = workspace
    stage(folder, "user_records", split_table(spark, sf001, "user_records", staging, 3))
    calls, prepare = [], record_streams.E.lookup
    monkeypatch.setattr(record_streams.E, "lookup", lambda *a: calls.append(a) or prepare(*a))
    record_streams.enrichment_stream(spark, folder, output=out, files_per_batch=1)
    assert len(glob.glob(f"{out}/orders/batch-*")) == 3 and len(calls) == 1
