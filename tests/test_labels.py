"""Dictionaries of any size translate inside the row and name the labels that they lack."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.baskets import basket_histogram, category_counts
from cartwheel.operators.labels import CATEGORY, PAYMENT, Labels


@pytest.fixture(scope="module")
def labels(spark):
    many = spark.range(20_000).select(
        F.concat(F.lit("标签 "), "id").alias("label"), F.lit(CATEGORY).alias("kind"), F.concat(F.lit("Group "), F.col("id") % 5).alias("english")
    )
    odd = [("it's \"quoted\" \\ here", CATEGORY, "Quoted"), ("", CATEGORY, "Blank"), ("标签 1", PAYMENT, "Cash"), (None, CATEGORY, "x"), ("y", CATEGORY, None)]
    return Labels(many.unionByName(spark.createDataFrame(odd, "label string, kind string, english string")))


def test_every_one_of_many_labels_is_found(spark, labels):
    text = F.concat(F.lit("标签 "), "id")
    rows = spark.range(20_000).select("id", labels.translate(text, CATEGORY).alias("name"))
    assert rows.where(F.col("name") == F.concat(F.lit("Group "), F.col("id") % 5)).count() == 20_000


def test_odd_labels_and_kinds(spark, labels):
    texts = ["it's \"quoted\" \\ here", "", "标签 1", "标签 20000", None, "y"]
    rows = spark.createDataFrame([(t,) for t in texts], "label string")
    names = rows.select(*(labels.translate(F.col("label"), kind, strict=False) for kind in (CATEGORY, PAYMENT, "none"))).collect()
    assert [r[0] for r in names] == ["Quoted", "Blank", "Group 1", None, None, None]
    assert [r[1] for r in names] == [None, None, "Cash", None, None, None]
    assert {r[2] for r in names} == {None}
    assert rows.select(labels.to_label(F.lit("Quoted"), CATEGORY)).first()[0] == texts[0]
    assert labels.grid(CATEGORY, PAYMENT, "a", "b").count() == 7


def test_order_jobs_take_many_labels_and_name_unknown_ones(spark, labels):
    schema = "items array<struct<major_category: string>>"
    orders = spark.createDataFrame([([("标签 7",), ("标签 12",), ("",)],), ([("标签 19999",)],)], schema)
    assert {tuple(r) for r in category_counts(basket_histogram(orders, labels)).collect()} == {("Group 2", 1), ("Blank", 1), ("Group 4", 1)}
    unknown = spark.createDataFrame([([("不存在",)],)], schema)
    with pytest.raises(Exception, match="unknown category label: 不存在"):
        basket_histogram(unknown, labels).collect()
