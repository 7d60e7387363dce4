"""Products that are bought in the same order.

Pairs are counted, not gathered: a best seller has one count for every partner, spread
over all tasks by the pair, and the ranking keeps a few rows per product before it
shuffles them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def product_counts(orders: DataFrame) -> DataFrame:
    """Order rows that hold each product: ``product_id, held``."""
    products = orders.select(F.explode(F.array_distinct(F.transform("items", lambda x: x["id"]))).alias("product_id"))
    return products.where("product_id is not null").groupBy("product_id").agg(F.count(F.lit(1)).alias("held"))


def pair_counts(orders: DataFrame) -> DataFrame:
    """Order rows that hold both of two products, ``a < b``: ``a, b, orders``."""
    ids = F.array_sort(F.array_distinct(F.array_compact(F.transform("items", lambda x: x["id"]))))
    first = orders.select(ids.alias("ids")).select("ids", F.posexplode("ids").alias("at", "a"))
    pairs = first.select("a", F.explode(F.expr("slice(ids, at + 2, size(ids))")).alias("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))


def best_partners(orders: DataFrame, k: int) -> DataFrame:
    """The ``k`` products in most of each product's orders: ``product_id, other_id, orders, rank``."""
    way = lambda one, other: F.struct(F.col(one).alias("product_id"), F.col(other).alias("other_id"))
    both = F.explode(F.array(way("a", "b"), way("b", "a")))
    listed = pair_counts(orders).select(both.alias("pair"), "orders").select("pair.*", "orders")
    order = Window.partitionBy("product_id").orderBy(F.desc("orders"), "other_id")
    return listed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def bought_together(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products most often bought with each product: ``product_id, rank, other_id, orders, confidence``.

    A product counts once per order row, and every row counts.  Ties go to the
    smaller id; products only bought alone have no row.  ``confidence`` is the share
    of the product's order rows that hold the other one, too.
    """
    return best_partners(orders, k).join(product_counts(orders), "product_id").select(
        "product_id", "rank", "other_id", "orders", (F.col("orders") / F.col("held")).alias("confidence")
    )


def related_products(orders: DataFrame, k: int = 10) -> DataFrame:
    """The partners of :func:`bought_together` in one row per product: ``product_id, related``.

    Each entry has the partner's ``product_id`` and ``closeness``: their joint orders over
    the geometric mean of the orders that hold either, so that best sellers do not
    come out on top merely because everybody buys them.
    """
    counts = product_counts(orders)
    others = counts.select(F.col("product_id").alias("other_id"), F.col("held").alias("other_held"))
    closeness = F.col("orders") / F.sqrt(F.col("held") * F.col("other_held"))
    entry = F.struct(F.col("other_id").alias("product_id"), closeness.alias("closeness"))
    pairs = best_partners(orders, k).join(others, "other_id").join(counts, "product_id")
    return pairs.groupBy("product_id").agg(F.collect_list(entry).alias("related"))  # at most k entries
