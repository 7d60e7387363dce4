"""Cleaning on hand-sized records: boundaries, undecided rules, NaN and duplicates.

The records are made up for the test.  Each starts from a valid base row and
changes one thing.
"""

from __future__ import annotations

import math

import pytest

from cartwheel.functions import rules as R
from cartwheel.operators import cleaning as C
from cartwheel.operators import profiling as P

SCHEMA = (
    "id bigint, age int, income double, gender string, registration_date string, last_login string, "
    "phone_number string, purchase_history string, login_history string, country string, is_active boolean, "
    "credit_score int"
)
BASE = dict(
    id=0, age=30, income=100.0, gender="F", registration_date="2020-01-01", last_login="2020-06-01T08:30:00+00:00",
    phone_number="555-0100", purchase_history='{"avg_price": 10}', login_history='{"login_count": 1}',
    country="CN", is_active=True, credit_score=700,
)
CHANGES = {
    1: {},
    2: {"age": 0},
    3: {"age": 120},
    4: {"age": 121, "income": -1.0},
    5: {"purchase_history": '{"avg_price": -0.01}'},
    6: {"login_history": '{"login_count": -1}'},
    7: {"login_history": '{"login_count": -0.5}'},
    8: {"registration_date": "2020-06-02"},
    9: {"registration_date": "2020-06-01"},
    10: {"phone_number": "555-0100x12"},
    11: {"age": None},
    12: {"purchase_history": '{"items":['},
    13: {"income": float("nan")},
}
FIELDS = list(BASE)


def record(i: int, **change):
    row = {**BASE, "id": i, **CHANGES.get(i, {}), **change}
    return tuple(row[f] for f in FIELDS)


@pytest.fixture(scope="module")
def records(spark):
    return spark.createDataFrame([record(i) for i in CHANGES], SCHEMA)


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_drop_violations_keeps_decided_valid_rows(records):
    kept = C.drop_violations(C.extract_json_fields(records))
    assert ids(kept) == [1, 2, 3, 7, 9, 13]


def test_unknown_rows_can_be_kept_on_request(records):
    kept = C.drop_violations(C.extract_json_fields(records), on_unknown="keep")
    assert ids(kept) == [1, 2, 3, 7, 9, 11, 12, 13]


def test_outlier_report(records):
    r = C.outlier_report(C.extract_json_fields(records)).first().asDict()
    assert r == {
        "rows_before": 13, "total_hits": 6, "violating_rows": 5, "unknown_rows": 2,
        "removed_rows": 7, "rows_after": 6, "total_hit_share": pytest.approx(6 / 13),
    }


def test_rule_hits_name_each_rule_once(records):
    hits = {r["rule"]: r["hits"] for r in C.rule_violation_counts(C.extract_json_fields(records)).collect()}
    assert hits == {name: 1 for name in R.default_rules()}


def test_login_count_truncates_toward_zero(records):
    got = dict(C.extract_json_fields(records).select("id", "login_count").collect())
    assert got[7] == 0 and got[6] == -1 and got[1] == 1


def test_missing_counts_nulls_but_drops_nan(records):
    profile = {r["column_name"]: r["null_count"] for r in P.null_profile(records, C.REQUIRED).collect()}
    assert profile["age"] == 1 and sum(profile.values()) == 1
    assert ids(C.drop_missing(records)) == [i for i in range(1, 14) if i not in (11, 13)]
    report = C.missing_report(records).first()
    assert (report["rows_before"], report["removed_rows"], report["rows_after"]) == (13, 2, 11)


def test_duplicates_need_every_column_equal(spark, records):
    extra = spark.createDataFrame([record(1), record(2, phone_number="555-0199"), record(13)], SCHEMA)
    both = records.unionByName(extra)
    assert both.count() == 16
    deduped = C.drop_duplicate_rows(both)
    assert deduped.count() == 14  # the copies of 1 and of 13 (NaN income) go; the other phone stays


def test_dedup_report_counts_in_one_pass(spark, records):
    extra = spark.createDataFrame([record(1), record(2, phone_number="555-0199"), record(13)], SCHEMA)
    r = C.dedup_report(records.unionByName(extra)).first().asDict()
    assert r == {"rows_before": 16, "rows_after": 14, "removed_rows": 2, "removed_share": pytest.approx(2 / 16)}
    assert P.count_rows(records).first()["rows"] == 13


def test_cleaning_is_idempotent(records):
    once = C.clean_records(records)
    twice = C.clean_records(once.select(*FIELDS))
    assert ids(once) == ids(twice) == [1, 2, 3, 7, 9]


def test_registration_day_ignores_time_and_offset(spark):
    rows = [
        record(1, registration_date="2020-06-01 23:59:59", last_login="2020-06-01T00:00:00-10:00"),
        record(2, registration_date="2020-6-2", last_login="2020-06-01T23:00:00+08:00"),
        record(3, registration_date="2020/06/02", last_login="2020-06-01T23:00:00+08:00"),
        record(4, registration_date="2020-06-02", last_login="not a date"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    flagged = df.select("id", R.rule_date_order().alias("r")).collect()
    assert {r["id"]: r["r"] for r in flagged} == {1: False, 2: True, 3: None, 4: None}


def test_phone_letters_only_ascii(spark):
    rows = [record(i, phone_number=p) for i, p in enumerate(["", "555 0100", "５５５", "N/A", "ext.5", None], 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["id"]: r["r"] for r in df.select("id", R.rule_phone_letters().alias("r")).collect()}
    assert got == {1: False, 2: False, 3: False, 4: True, 5: True, 6: None}


def test_income_rule_passes_nan_and_negative_zero(spark):
    rows = [record(i, income=v) for i, v in enumerate([0.0, -0.0, math.nan, -0.01], 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["id"]: r["r"] for r in df.select("id", R.rule_negative_income().alias("r")).collect()}
    assert got == {1: False, 2: False, 3: False, 4: True}
