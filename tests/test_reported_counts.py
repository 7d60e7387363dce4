"""Reports and regrouping that must hold on empty inputs, in any time zone and when tasks run again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import cleaning_jobs, inputs
from cartwheel.session import row_id
from cartwheel.sources.catalog import read_catalog
from cartwheel.streaming import order_streams


@pytest.fixture
def empty_records(spark, sf0001, tmp_path) -> str:
    inputs.records(spark, sf0001).limit(0).write.parquet(str(tmp_path / "user_records.parquet"))
    return str(tmp_path)


def test_cleaning_steps_accept_an_empty_table(spark, empty_records):
    assert cleaning_jobs.dedup_records(spark, empty_records).collect() == [(0, 0, 0, None)]
    assert cleaning_jobs.cleaning_chain(spark, empty_records).count() == 0


def test_records_are_numbered_before_they_are_shuffled(spark, sf0001):
    plan = inputs.numbered_records(spark, sf0001).select(row_id(inputs.numbered_records(spark, sf0001)))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert "monotonically_increasing_id" in text
    assert "monotonically_increasing_id" not in text.split("RepartitionByExpression")[0]


@pytest.mark.parametrize("zone", ["Asia/Shanghai", "America/New_York"])
def test_orders_fall_in_their_calendar_day_in_every_zone(spark, sf0001, zone):
    known = order_streams.daily_category_item_counts(spark, sf0001).agg(F.min("day"), F.max("day")).first()
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert order_streams.daily_category_item_counts(spark, sf0001).agg(F.min("day"), F.max("day")).first() == known
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_truncated_catalog_stops_the_job(spark):
    cut = spark.createDataFrame([(1, '{"products": [{"id": 1, "category"')], "catalog_id int, body string")
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        read_catalog(cut).collect()
