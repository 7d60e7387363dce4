"""Empty inputs and ANSI mode: reports stay defined, results do not depend on the SQL mode."""

from __future__ import annotations

import pytest

from cartwheel.operators import baskets as B
from cartwheel.operators import cleaning as C
from cartwheel.operators import items as I
from cartwheel.operators import profiling as P
from cartwheel.operators.labels import Labels
from cartwheel.plans import profiling_jobs
from cartwheel.sources.files import ORDER_SCHEMA
from test_cleaning_fixture import CHANGES, SCHEMA, record

LABELS = [("电子产品", "category", "Electronics"), ("服装用品", "category", "Apparel"), ("现金", "payment", "Cash"),
          ("已退款", "refund", "FullRefund")]


def test_empty_reports(spark):
    empty = spark.createDataFrame([], SCHEMA)
    report = C.outlier_report(C.extract_json_fields(empty)).first()
    assert report["rows_before"] == 0 and report["total_hit_share"] is None
    assert C.missing_report(empty).first()["removed_share"] is None
    assert C.dedup_report(empty).first()["removed_share"] is None
    assert all(r["null_share"] is None for r in P.null_profile(empty).collect())


def test_empty_orders_give_zero_support(spark):
    orders = spark.createDataFrame([], ORDER_SCHEMA)
    labels = Labels(spark.createDataFrame(LABELS, "label string, kind string, english string"))
    metrics = B.category_metrics(B.basket_histogram(orders, labels), labels).collect()
    assert len(metrics) == 4 and all(r["support"] == 0.0 and r["confidence"] == 0.0 for r in metrics)
    hist = I.item_histogram(orders, labels)
    pay = I.payment_metrics(hist, labels, I.order_count(orders)).collect()
    assert len(pay) == 2 and all(r["support"] == 0.0 for r in pay)
    assert I.preferred_payment(I.high_value_payments(hist)).count() == 0


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cleaning_same_with_and_without_ansi(spark, ansi):
    saved = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        records = spark.createDataFrame([record(i) for i in CHANGES], SCHEMA)
        kept = sorted(r["id"] for r in C.drop_violations(C.extract_json_fields(records)).collect())
        report = C.outlier_report(C.extract_json_fields(records)).first()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", saved)
    assert kept == [1, 2, 3, 7, 9, 13]
    assert (report["total_hits"], report["violating_rows"], report["unknown_rows"]) == (6, 5, 2)


def test_missing_required_columns_are_all_named(spark, tmp_path):
    records = spark.createDataFrame([record(1)], SCHEMA).drop("gender", "last_login").withColumnRenamed("age", "Age")
    with pytest.raises(ValueError, match="age, gender, last_login"):
        C.require_columns(records)
    folder = tmp_path / "tables"
    records.write.parquet(str(folder / "user_records.parquet"))
    with pytest.raises(ValueError, match="missing required columns"):
        profiling_jobs.null_check(spark, str(folder))


def test_only_the_fields_in_use_are_validated(spark):
    """A missing payment does not stop the seasons, nor an unreadable date the payments."""
    labels = Labels(spark.createDataFrame(LABELS, "label string, kind string, english string"))
    schema = "payment_method string, payment_status string, purchase_date string, major_category string, price double"
    unpaid = spark.createDataFrame([(None, None, "2022-5-1", "服装用品", 1.0)], schema)
    undated = spark.createDataFrame([("现金", None, "soon", "unknown", 6000.0)], schema)
    assert [r["quarter"] for r in I.histogram_of_items(unpaid, labels, fields=("quarter", "category")).collect()] == [2]
    assert [r["high_value"] for r in I.histogram_of_items(undated, labels, fields=("payment", "high_value")).collect()] == [True]
    for table in (unpaid, undated):
        with pytest.raises(Exception, match="unknown|unreadable"):
            I.histogram_of_items(table, labels).collect()
