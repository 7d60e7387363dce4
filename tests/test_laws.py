"""Laws the results must satisfy, and brute-force checks of the queries without a reference statement."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import duckdb
import pytest
from compare import spark_rows
from pyspark.sql import functions as F

from cartwheel.operators import baskets as B
from cartwheel.operators import cleaning as C
from cartwheel.operators import items as I
from cartwheel.operators.labels import CATEGORY, Labels
from cartwheel.plans import analysis_jobs, cleaning_jobs, inputs, profiling_jobs


@pytest.fixture(scope="module")
def baskets(spark, sf001):
    """Every order's English basket, computed here in Python from the raw rows."""
    names = {r["label"]: r["english"] for r in spark.read.parquet(f"{sf001}/label_names.parquet").collect() if r["kind"] == CATEGORY}
    rows = spark.read.parquet(f"{sf001}/enriched_orders.parquet").select("items").collect()
    return [frozenset(names[i["major_category"]] for i in r["items"]) for r in rows]


def test_frequent_itemsets_match_brute_force(spark, sf001, baskets):
    n = len(baskets)
    counts = Counter()
    for b in baskets:
        for k in range(1, len(b) + 1):
            counts.update(frozenset(c) for c in combinations(sorted(b), k))
    expected = {tuple(sorted(s)): c for s, c in counts.items() if c >= 0.02 * n}
    got = {tuple(r["itemset"]): r["orders"] for r in analysis_jobs.frequent_category_itemsets(spark, sf001).collect()}
    assert got == expected
    for itemset, orders in got.items():
        for k in range(1, len(itemset)):
            for sub in combinations(itemset, k):
                assert got[sub] >= orders


def test_multi_category_rules_match_brute_force(spark, sf001, baskets):
    n = len(baskets)

    def holds(s):
        return sum(1 for b in baskets if s <= b)

    cats = sorted(set().union(*baskets))
    expected = {}
    for k in range(1, len(cats)):
        for x in combinations(cats, k):
            sx = holds(frozenset(x))
            if not sx:
                continue
            for y in cats:
                if y in x:
                    continue
                both = holds(frozenset(x) | {y})
                if both / n >= 0.02 and both / sx >= 0.5:
                    expected[(x, y)] = (both / n, both / sx)
    got = {(tuple(r[0]), r[1]): (r[2], r[3]) for r in analysis_jobs.multi_category_rules(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for key, (s, c) in got.items():
        assert s == pytest.approx(expected[key][0]) and c == pytest.approx(expected[key][1])


def test_support_symmetric_and_confidence_sums(spark, sf001):
    sup = {(r[0], r[1]): r[2] for r in analysis_jobs.category_support(spark, sf001).collect()}
    assert len(sup) == 64 and all(sup[(a, b)] == sup[(b, a)] for a, b in sup)
    pay = analysis_jobs.payment_confidence(spark, sf001).groupBy("payment").agg(F.sum("confidence").alias("s"))
    assert all(r["s"] == pytest.approx(1.0) or r["s"] == 0 for r in pay.collect())
    ref = analysis_jobs.refund_confidence(spark, sf001).groupBy("status").agg(F.sum("confidence").alias("s"))
    assert all(r["s"] == pytest.approx(1.0) or r["s"] == 0 for r in ref.collect())


def test_quarter_totals_sum_the_quarterly_counts(spark, sf001):
    totals = dict(analysis_jobs.quarter_totals(spark, sf001).collect())
    per = analysis_jobs.quarterly_category_counts(spark, sf001).groupBy("Quarter").agg(F.sum("Count")).collect()
    assert totals == {r[0]: r[1] for r in per if r[1]}


def test_results_survive_repartitioning(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/enriched_orders.parquet")
    labels = Labels(spark.read.parquet(f"{sf001}/label_names.parquet"))
    one = sorted(B.category_counts(B.basket_histogram(orders.coalesce(1), labels)).collect())
    many = sorted(B.category_counts(B.basket_histogram(orders.repartition(13), labels)).collect())
    assert one == many
    h1 = sorted(I.item_histogram(orders.coalesce(1), labels).collect(), key=repr)
    h2 = sorted(I.item_histogram(orders.repartition(7, "shard"), labels).collect(), key=repr)
    assert h1 == h2


def test_item_price_quantiles_within_rank_bound(spark, sf001):
    labels = {r["label"]: r["english"] for r in spark.read.parquet(f"{sf001}/label_names.parquet").collect()}
    prices = {}
    for r in spark.read.parquet(f"{sf001}/enriched_orders.parquet").select("items").collect():
        for i in r["items"]:
            prices.setdefault(labels[i["major_category"]], []).append(i["price"])
    for r in analysis_jobs.approx_item_price_quantiles(spark, sf001).collect():
        values = prices[r["category"]]
        n = len(values)
        assert r["items"] == n
        for p, q in ((0.5, r["median_price"]), (0.9, r["p90_price"])):
            lo = sum(1 for v in values if v < q)
            hi = sum(1 for v in values if v <= q)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_preview_and_examples_come_from_the_table(spark, odd):
    table = spark.read.parquet(f"{odd}/user_records.parquet")
    preview = profiling_jobs.preview_records(spark, odd)
    assert preview.count() == 5 and preview.subtract(table).count() == 0
    examples = profiling_jobs.column_examples(spark, odd).collect()
    assert len(examples) == 21
    for r in examples:
        column = r["column_name"]
        if r["example"] == "NULL":
            assert table.filter(F.col(column).isNull()).limit(1).count() == 1
        else:
            assert table.filter(F.col(column).cast("string") == r["example"]).limit(1).count() == 1


def test_schema_report(spark, odd):
    rows = profiling_jobs.schema_report(spark, odd).collect()
    assert [r["column_name"] for r in rows][:3] == ["id", "age", "income"]
    assert rows[0]["data_type"] == "bigint" and rows[10]["data_type"] == "boolean" and all(r["nullable"] for r in rows)


def test_overview_statistics(spark, odd):
    stats = {r["column_name"]: r for r in profiling_jobs.records_overview(spark, odd).collect()}
    assert "is_active" not in stats and len(stats) == 11
    exact = duckdb.sql(
        f"SELECT count(age), min(age), max(age), count(gender), min(gender), max(gender) "
        f"FROM read_parquet('{odd}/user_records.parquet')"
    ).fetchall()[0]
    age, gender = stats["age"], stats["gender"]
    assert (age["count"], age["min_number"], age["max_number"]) == exact[:3]
    assert (gender["count"], gender["min_text"], gender["max_text"]) == exact[3:]
    assert gender["mean"] is None and age["min_text"] is None


def test_cleaning_chain_matches_filters_then_dedup(spark, odd):
    chain = cleaning_jobs.cleaning_chain(spark, odd)
    records = spark.read.parquet(f"{odd}/user_records.parquet")
    direct = C.drop_violations(C.extract_json_fields(C.drop_missing(records))).dropDuplicates()
    assert chain.count() == direct.count()
    assert chain.subtract(direct).count() == 0 and chain.distinct().count() == chain.count()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_joint_histograms_equal_the_single_ones(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    labels = Labels(inputs.label_names(spark, folder))
    orders = inputs.orders(spark, folder)
    nothing = orders.limit(1).withColumn("items", F.slice("items", 1, 0))  # an order without items has an empty basket
    orders = orders.unionByName(nothing)
    baskets, items = I.order_histograms(orders, labels)
    assert spark_rows(baskets) == spark_rows(B.basket_histogram(orders, labels))
    assert spark_rows(items) == spark_rows(I.item_histogram(orders, labels))
