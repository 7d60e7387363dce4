"""Models and published reports: consistent with the data and with the numeric tables."""

from __future__ import annotations

import pytest
from cartwheel.plans import analysis_jobs


def test_refund_model_reports_held_out_quality(spark, sf001):
    row = analysis_jobs.refund_propensity_model(spark, sf001).first()
    orders = spark.read.parquet(f"{sf001}/enriched_orders.parquet").count()
    assert row["train_orders"] + row["test_orders"] == orders
    assert 0.0 <= row["auc"] <= 1.0 and 0.0 <= row["accuracy"] <= 1.0
    assert row["accuracy"] >= min(row["refund_rate"], 1 - row["refund_rate"])


@pytest.mark.parametrize(
    "report,numbers,key",
    [
        (analysis_jobs.payment_association_report, analysis_jobs.payment_support, "payment"),
        (analysis_jobs.refund_association_report, analysis_jobs.refund_support, "status"),
    ],
)
def test_reports_match_numeric_support(spark, sf001, report, numbers, key):
    labels = {r["english"]: r["label"] for r in spark.read.parquet(f"{sf001}/label_names.parquet").collect()}
    expected = {(labels[r["category"]], labels[r[key]]): f"{r['support'] * 100:.2f}%" for r in numbers(spark, sf001).collect()}
    got = {(r[0], r[1]): r[2] for r in report(spark, sf001).collect()}
    assert got == expected


def test_category_report_is_electronics_focus(spark, sf001):
    rows = analysis_jobs.category_association_report(spark, sf001).collect()
    focus = {r["Category"]: r["Support"] for r in analysis_jobs.focus_associations(spark, sf001).collect()}
    labels = {r["label"]: r["english"] for r in spark.read.parquet(f"{sf001}/label_names.parquet").collect()}
    assert len(rows) == 7 and all(labels[r[0]] == "Electronics" for r in rows)
    assert {labels[r[1]]: r[2] for r in rows} == {k: f"{v * 100:.2f}%" for k, v in focus.items()}
