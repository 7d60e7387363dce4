"""Round trips through the file sources and sinks, with Chinese text, nulls and empty results."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from compare import spark_rows
from cartwheel.sources import files as S
from cartwheel.sources.catalog import read_catalog

ORDERS = [
    ([("智能手机", 6000.0, "电子产品", 1), ("上衣", 100.0, "服装用品", 3)], "现金", None, "2023-1-5", 2),
    ([("零食", 10.0, "食品", 4)], "支付宝", "部分退款", "2024-12-31", 1),
]


def test_jsonl_round_trip_keeps_nulls_and_text(spark, tmp_path):
    df = spark.createDataFrame(ORDERS, S.ORDER_SCHEMA)
    S.write_jsonl(df, str(tmp_path / "orders"))
    text = "".join(open(p, encoding="utf-8").read() for p in sorted((tmp_path / "orders").glob("part-*")))
    assert '"payment_status":null' in text and "智能手机" in text
    back = S.read_orders_jsonl(spark, [str(tmp_path / "orders")])
    assert spark_rows(back) == spark_rows(df)


def test_csv_keeps_header_on_empty_result(spark, tmp_path):
    empty = spark.createDataFrame([], "Antecedent string, Consequent string, Support double, Confidence double")
    S.write_csv(empty, str(tmp_path / "rules"))
    part = next(p for p in (tmp_path / "rules").glob("part-*"))
    assert open(part, encoding="utf-8").read().startswith("Antecedent,Consequent,Support,Confidence")


def test_parquet_tree_reads_nested_files_only(spark, tmp_path):
    df = spark.range(5).withColumn("label", F.lit("标签"))
    S.write_parquet(df.filter("id < 2"), str(tmp_path / "root" / "a"))
    S.write_parquet(df.filter("id >= 2"), str(tmp_path / "root" / "b" / "c"))
    (tmp_path / "root" / "notes.txt").write_text("not parquet")
    back = S.scan_parquet_tree(spark, str(tmp_path / "root"))
    assert sorted(r["id"] for r in back.collect()) == [0, 1, 2, 3, 4]


def test_catalog_document_entries(spark):
    # A made-up catalog document: id 7 twice, a string id, a missing category and a price without decimals.
    body = json.dumps({"catalog_version": "t", "products": [
        {"id": 7, "category": " 零食", "price": 5000},
        {"id": "8", "category": "文具", "price": 1.5},
        {"id": 9.0, "price": None},
        {"id": 7, "category": "零食", "price": 12.25},
    ]}, ensure_ascii=False)
    docs = spark.createDataFrame([(3, body)], "catalog_id int, body string")
    rows = [tuple(r) for r in read_catalog(docs).orderBy("position").collect()]
    assert rows == [(3, 0, 7, " 零食", 5000.0), (3, 1, None, "文具", 1.5), (3, 2, 9, None, None), (3, 3, 7, "零食", 12.25)]


def test_register_view_exposes_sql(spark):
    S.register_view(spark.range(3), "user_behavior")
    assert spark.sql("SELECT count(*) FROM user_behavior").first()[0] == 3


def test_stream_reader_accepts_a_single_file(spark, sf001):
    path = os.path.join(sf001, "label_names.parquet")
    stream = S.read_stream(spark, path, spark.read.parquet(path).schema)
    assert stream.isStreaming and stream.columns == ["label", "kind", "english"]
