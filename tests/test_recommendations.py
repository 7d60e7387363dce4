"""Recommendations on rows small enough to work out by hand, one customer owning nearly everything."""

from __future__ import annotations

import math

from cartwheel.operators.customers import recommendations
from cartwheel.operators.pairs import related_products


def scores(baskets, owned, k):
    """The definition, pair by pair."""
    held = {p: sum(p in b for b in baskets) for b in baskets for p in b}
    joint = {(p, q): sum(p in b and q in b for b in baskets) for p in held for q in held if p != q}
    partners = {p: sorted((-n, q) for (a, q), n in joint.items() if a == p and n)[:k] for p in held}
    out = {}
    for customer, products in owned.items():
        total = {}
        for p in products:
            for n, q in partners.get(p, []):
                if q not in products:
                    total[q] = total.get(q, 0) - n / math.sqrt(held[p] * held[q])
        best = sorted((-round(s, 9), q) for q, s in total.items())[:k]
        out |= {(customer, i + 1): (q, -s) for i, (s, q) in enumerate(best)}
    return out


def test_offers_follow_the_definition(spark):
    baskets = [{(i * j) % 17 for j in range(1, 2 + i % 5)} for i in range(60)] + [{1, 2}] * 3 + [{50}]
    owned = {1: {1}, 2: {2, 3, 50}, 3: set(range(15)), 4: {50}, 5: {999}, 6: set(range(17))}
    orders = spark.createDataFrame([([(p,) for p in sorted(b)] * 2,) for b in baskets], "items array<struct<id: bigint>>")
    bought = [(c, p) for c, products in owned.items() for p in products for _ in range(1 + p % 3)]
    items = spark.createDataFrame(bought, "id bigint, product_id bigint")
    rows = recommendations(items, related_products(orders, 4), 4).collect()
    got = {(r.id, r["rank"]): (r.product_id, r.score) for r in rows}
    want = scores(baskets, owned, 4)
    assert len(rows) == len(got) and got.keys() == want.keys()
    assert {c for c, _ in got} == {1, 2, 3}
    for key, (product, score) in want.items():
        assert got[key][0] == product and math.isclose(got[key][1], score, abs_tol=2e-9), key


def test_empty_tables(spark):
    orders = spark.createDataFrame([], "items array<struct<id: bigint>>")
    items = spark.createDataFrame([(1, 2)], "id bigint, product_id bigint")
    assert recommendations(items, related_products(orders)).collect() == []
    assert recommendations(items.limit(0), related_products(orders)).collect() == []


def test_candidates_move_once(spark):
    """They are ten times the purchases, so summing and ranking share one shuffle."""
    orders = spark.createDataFrame([([(1,), (2,)],)], "items array<struct<id: bigint>>")
    items = spark.createDataFrame([(1, 2)], "id bigint, product_id bigint")
    plan = recommendations(items, related_products(orders))._jdf.queryExecution().executedPlan().toString()
    # The other one makes the purchases distinct.
    assert plan.count("Exchange hashpartitioning(id#") == 2
