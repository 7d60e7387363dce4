"""Strict JSON reads: exactly one value, integral ids, decimal text and truncated counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwheel.functions.json_values import (
    integral_number,
    json_text,
    number_or_decimal_text,
    strict_json,
    truncated_int,
    with_json_document,
)

DOCUMENTS = [
    ('{"items": []} trailing', None),
    ('{"a":1}{"b":2}', None),
    ('{"a":1} }', None),
    (' {"a":1}  ', '{"a":1}'),
    ('{"items":[', None),
    ("[]", "[]"),
    ('{"a":1}, null', None),
    ('{"a":1},null] x', None),
    ('{"a": null}', '{"a":null}'),
    ('{"a":1}] {"b":2}', None),
    ('\n{"a":\n 1}\n', '{"a":1}'),
    ("", None),
    ("NaN", None),
    (None, None),
]


def test_strict_json_accepts_exactly_one_value(spark):
    df = spark.createDataFrame([(d,) for d, _ in DOCUMENTS], "t string")
    got = [r["v"] for r in df.select(F.to_json(strict_json(F.col("t"))).alias("v")).collect()]
    assert got == [expected for _, expected in DOCUMENTS]


def test_staged_document_matches_single_expression(spark):
    df = spark.createDataFrame([(d,) for d, _ in DOCUMENTS], "t string")
    staged = with_json_document(df, "t", "doc").select(F.to_json("doc").alias("v"))
    assert [r["v"] for r in staged.collect()] == [e for _, e in DOCUMENTS]


# (JSON value of "v", integral id, number or decimal text, truncated int, text)
VALUES = [
    ("5", 5, 5.0, 5, None),
    ("5.0", 5, 5.0, 5, None),
    ('"5"', None, 5.0, 5, "5"),
    ("5.5", None, 5.5, 5, None),
    ("true", None, None, None, None),
    ("null", None, None, None, None),
    ("1e2", 100, 100.0, None, None),
    ("99999999999999999999", None, 1e20, None, None),
    ('"N/A"', None, None, None, "N/A"),
    ('"3.7"', None, 3.7, 3, "3.7"),
    ("-0.5", None, -0.5, 0, None),
    ('"12"', None, 12.0, 12, "12"),
    ('"1e2"', None, None, None, "1e2"),
    ("2147483648", 2147483648, 2147483648.0, None, None),
    ('{"x":1}', None, None, None, None),
]


@pytest.mark.parametrize("raw,ident,number,count,text", VALUES)
def test_scalar_reads(spark, raw, ident, number, count, text):
    df = spark.createDataFrame([('{"v": %s}' % raw,)], "t string")
    v = F.try_variant_get(strict_json(F.col("t")), "$.v", "variant")
    row = df.select(
        integral_number(v).alias("i"), number_or_decimal_text(v).alias("d"), truncated_int(v).alias("n"), json_text(v).alias("s")
    ).first()
    assert (row["i"], row["d"], row["n"], row["s"]) == (ident, number, count, text)


def test_missing_key_reads_null(spark):
    df = spark.createDataFrame([("{}",)], "t string")
    v = F.try_variant_get(strict_json(F.col("t")), "$.v", "variant")
    row = df.select(integral_number(v).alias("i"), number_or_decimal_text(v).alias("d"), truncated_int(v).alias("n")).first()
    assert (row["i"], row["d"], row["n"]) == (None, None, None)
