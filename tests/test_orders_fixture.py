"""Enrichment and purchase analytics on hand-sized records and catalog.

Records, catalog and taxonomy are made up for the test.  The catalog lists
id 4 twice; the later listing wins.  Minor category 模型 appears under two
majors; the later taxonomy entry wins.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import baskets as B
from cartwheel.operators import catalog as K
from cartwheel.operators import enrichment as E
from cartwheel.operators import items as I
from cartwheel.operators.labels import Labels
from cartwheel.sources.catalog import read_catalog

LABELS = [
    ("电子产品", "category", "Electronics"), ("汽车用品", "category", "Automotive"), ("服装用品", "category", "Apparel"),
    ("食品", "category", "Food"), ("家居用品", "category", "Home"), ("母婴用品", "category", "Baby"),
    ("办公用品", "category", "Office"), ("运动用品", "category", "Sports"),
    ("现金", "payment", "Cash"), ("支付宝", "payment", "Alipay"), ("信用卡", "payment", "CreditCard"),
    ("银联", "payment", "UnionPay"), ("储蓄卡", "payment", "DebitCard"), ("微信支付", "payment", "WeChatPay"),
    ("云闪付", "payment", "CloudPay"), ("已退款", "refund", "FullRefund"), ("部分退款", "refund", "PartialRefund"),
]
TAXONOMY = [(1, "文具", "办公用品"), (2, "智能手机", "电子产品"), (3, "耳机", "电子产品"), (4, "上衣", "服装用品"),
            (5, "零食", "食品"), (6, "模型", "家居用品"), (7, "模型", "办公用品")]
PRODUCTS = [(4, "文具", 1), (1, "智能手机", 6000), (2, "耳机", 5000), (3, "上衣", 100), (4, "零食", 10), (5, "模型", 7000)]


def purchase(items, payment="现金", status="已支付", date="2023-01-01"):
    return json.dumps({"items": items, "payment_method": payment, "payment_status": status, "purchase_date": date},
                      ensure_ascii=False)


DOCUMENTS = [
    (1, purchase([{"id": 1}, {"id": 2}, {"id": 3}], "现金", "已退款", "2023-01-15")),
    (2, purchase([{"id": 1}, {"id": 1}, {"id": 99}], "支付宝", "已支付", "2024-3-31")),
    (3, purchase([{"id": 3}, {"id": 4}], "现金", "部分退款", "2023-04-01")),
    (4, purchase([{"id": 5}, {"id": None}], "支付宝", "已退款", "2023-12-31")),
    (5, purchase([{"id": 99}, {"id": "1"}])),
    (6, purchase([])),
    (7, purchase([{"id": 1}, {"name": "no id"}])),
    (8, '{"items":['),
    (9, json.dumps({"payment_method": "现金"}, ensure_ascii=False)),
    (10, None),
]


@pytest.fixture(scope="module")
def labels(spark):
    return Labels(spark.createDataFrame(LABELS, "label string, kind string, english string"))


@pytest.fixture(scope="module")
def index(spark):
    body = json.dumps({"catalog_version": "t", "products": [{"id": i, "category": c, "price": p} for i, c, p in PRODUCTS]},
                      ensure_ascii=False)
    docs = spark.createDataFrame([(1, body)], "catalog_id int, body string")
    tax = spark.createDataFrame(TAXONOMY, "entry_no int, minor_category string, major_category string")
    return K.index_catalog(K.classify_catalog(read_catalog(docs), tax))


@pytest.fixture(scope="module")
def records(spark):
    return spark.createDataFrame(DOCUMENTS, "id bigint, purchase_history string")


@pytest.fixture(scope="module")
def orders(records, index):
    return E.build_orders(records, index).withColumn("shard", F.lit(0)).cache()


def test_catalog_last_listing_and_taxonomy(index):
    got = {r["id"]: (r["category"], r["price"], r["major_category"]) for r in index.collect()}
    assert got == {4: ("零食", 10.0, "食品"), 1: ("智能手机", 6000.0, "电子产品"), 2: ("耳机", 5000.0, "电子产品"),
                   3: ("上衣", 100.0, "服装用品"), 5: ("模型", 7000.0, "办公用品")}


def test_rejects_and_outcomes(records, index):
    reasons = dict(E.purchase_rejects(records).select("id", "reason").collect())
    assert reasons == {7: "item_without_id", 8: "invalid_json", 9: "no_items", 10: "null_document"}
    outcomes = dict(E.purchase_outcomes(records, index).collect())
    assert outcomes == {"order": 4, "no_match": 2, "null_document": 1, "invalid_json": 1, "not_an_object": 0,
                        "no_items": 1, "item_without_id": 1}


def test_orders_keep_item_order_and_repeats(orders):
    got = sorted((r["item_count"], [i["id"] for i in r["items"]], r["purchase_date"]) for r in orders.collect())
    assert got == [(1, [5], "2023-12-31"), (2, [1, 1], "2024-3-31"), (2, [3, 4], "2023-04-01"), (3, [1, 2, 3], "2023-01-15")]


def test_category_counts_and_rules(orders, labels):
    hist = B.basket_histogram(orders, labels)
    assert dict(B.category_counts(hist).collect()) == {"Electronics": 2, "Apparel": 2, "Food": 1, "Office": 1}
    metrics = B.category_metrics(hist, labels)
    rules = {(r[0], r[1]): (r[2], r[3]) for r in B.category_rules(metrics).collect()}
    assert rules == {
        ("Apparel", "Apparel"): (0.5, 1.0), ("Electronics", "Electronics"): (0.5, 1.0),
        ("Food", "Food"): (0.25, 1.0), ("Office", "Office"): (0.25, 1.0),
        ("Electronics", "Apparel"): (0.25, 0.5), ("Apparel", "Electronics"): (0.25, 0.5),
        ("Apparel", "Food"): (0.25, 0.5), ("Food", "Apparel"): (0.25, 1.0),
    }
    focus = {r["Category"]: (r["Support"], r["Confidence"]) for r in B.focus_associations(metrics).collect()}
    assert len(focus) == 7 and focus["Apparel"] == (0.25, 0.5)
    assert all(v == (0.0, 0.0) for k, v in focus.items() if k != "Apparel")


def test_payment_refund_and_seasons(orders, labels):
    hist = I.item_histogram(orders, labels)
    counts = {(r[0], r[1]): r[2] for r in I.payment_category_counts(hist).collect()}
    assert counts == {("Cash", "Electronics"): 2, ("Cash", "Apparel"): 2, ("Cash", "Food"): 1,
                      ("Alipay", "Electronics"): 2, ("Alipay", "Office"): 1}
    n = I.order_count(orders)
    pay = [tuple(r) for r in I.attribute_rules(I.payment_metrics(hist, labels, n), "payment", "Payment", 0.01, 0.6).collect()]
    assert pay == [("Alipay", "Electronics", 0.5, pytest.approx(2 / 3))]
    ref = [tuple(r) for r in I.attribute_rules(I.refund_metrics(hist, labels, n), "status", "Status", 0.005, 0.4).collect()]
    assert ref == [("FullRefund", "Electronics", 0.5, 0.5), ("PartialRefund", "Apparel", 0.25, 0.5),
                   ("PartialRefund", "Food", 0.25, 0.5)]
    high = dict(I.high_value_payments(hist).collect())
    assert high == {"Alipay": 3, "Cash": 1}
    assert [tuple(r) for r in I.preferred_payment(I.high_value_payments(hist)).collect()] == [("Alipay", 3)]
    seasons = {(r[0], r[1]): r[2] for r in I.quarterly_category_counts(hist, labels).collect()}
    assert len(seasons) == 32
    assert {k: v for k, v in seasons.items() if v} == {(1, "Electronics"): 4, (1, "Apparel"): 1, (2, "Apparel"): 1,
                                                        (2, "Food"): 1, (4, "Office"): 1}


def test_unknown_label_stops_the_job(spark, orders):
    partial = Labels(spark.createDataFrame([l for l in LABELS if l[2] != "Office"], "label string, kind string, english string"))
    with pytest.raises(Exception, match="unknown category label: 办公用品"):
        B.category_counts(B.basket_histogram(orders, partial)).collect()


def test_tie_goes_to_first_name(spark):
    tied = spark.createDataFrame([("WeChatPay", 3), ("Alipay", 3), ("Cash", 1)], "payment string, items bigint")
    assert [tuple(r) for r in I.preferred_payment(tied).collect()] == [("Alipay", 3)]
