"""The demand forecast: never worse than last year's sales, and right on rows with a known answer."""

from __future__ import annotations

import datetime
import os

import pytest

from cartwheel.operators.demand import demand_forecast
from cartwheel.plans import inputs

SCHEMA = "items array<struct<id: bigint>>, purchase_date string"


def orders(spark, sold):
    """One order per (product, date, number of items)."""
    return spark.createDataFrame([([(p,)] * n, day) for p, day, n in sold], SCHEMA)


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "odd"])
def test_forecast_beats_the_same_quarter_a_year_earlier(spark, data_dir, name):
    table = inputs.orders(spark, os.path.join(data_dir, name))
    rows = demand_forecast(table).collect()
    latest, following = sorted({r.quarter for r in rows})
    sold = {}
    for order in table.select("items", "purchase_date").collect():
        year, month, _ = map(int, order.purchase_date.split("-"))
        for item in order["items"]:
            key = (item.id, datetime.date(year, 3 * ((month - 1) // 3) + 1, 1))
            sold[key] = sold.get(key, 0) + 1
    assert latest == max(q for _, q in sold) and (following - latest).days in range(89, 93)
    products = {p for p, _ in sold}
    tested = {r.product_id: r for r in rows if r.quarter == latest}
    assert set(tested) == products and len(rows) == 2 * len(products)
    assert all(tested[p]["items"] == sold.get((p, latest), 0) for p in products)
    assert all(r["items"] is None for r in rows if r.quarter == following)
    assert all(0 <= r.forecast < float("inf") for r in rows)
    before = latest.replace(year=latest.year - 1)
    naive = sum(abs(sold.get((p, before), 0) - r["items"]) for p, r in tested.items())
    assert sum(abs(r.forecast - r["items"]) for r in tested.values()) <= naive


def test_products_with_seasons_of_their_own_keep_them(spark):
    halves = {1: ("2-1", "05-31"), 2: ("08-01", "11-11")}  # one product sells in spring, the other in autumn
    sold = [(p, f"{y}-{day}", 40) for p, days in halves.items() for y in (2021, 2022, 2023) for day in days]
    sold.remove((2, "2023-11-11", 40))
    rows = {(r.product_id, str(r.quarter)): r for r in demand_forecast(orders(spark, sold)).collect()}
    assert rows[2, "2023-07-01"].forecast == rows[2, "2023-07-01"]["items"] == 40
    assert rows[1, "2023-07-01"].forecast == rows[1, "2023-07-01"]["items"] == 0


def test_later_orders_do_not_change_a_forecast(spark):
    past = [(p, f"{y}-{m}-15", 1 + (p * m + y) % 5) for p in range(6) for y in (2021, 2022) for m in (1, 4, 7, 10)]
    ahead = {r.product_id: r.forecast for r in demand_forecast(orders(spark, past)).collect() if r["items"] is None}
    more = past + [(p, "2023-03-31", 9 * p) for p in range(6)]
    tested = {r.product_id: r.forecast for r in demand_forecast(orders(spark, more)).collect() if r["items"] is not None}
    assert tested == pytest.approx(ahead)


def test_short_histories_and_empty_tables(spark):
    assert demand_forecast(orders(spark, [])).collect() == []
    rows = demand_forecast(orders(spark, [(7, "2024-12-31", 3)])).collect()
    assert [(str(r.quarter), r["items"]) for r in rows] == [("2024-10-01", 3), ("2025-01-01", None)]
    assert all(r.forecast >= 0 for r in rows)
    nothing = demand_forecast(orders(spark, [(7, "2024-12-31", 3), (7, "2025-01-01", 0)])).collect()
    assert [(str(r.quarter), r["items"]) for r in nothing] == [("2025-01-01", 0), ("2025-04-01", None)]
