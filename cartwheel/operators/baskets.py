"""Basket analytics: which major categories are bought together.

Every order is reduced inside its row to its basket, the sorted set of the
English names of its items' major categories.  Orders are then counted per
distinct basket: with eight categories there are at most 256 baskets, so the
one shuffle of the job moves a few hundred partial counts whatever the number
of orders, and a hot basket is absorbed by map-side aggregation.  Counts, pair
counts, support, confidence, rules and frequent itemsets all derive from that
histogram.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.labels import CATEGORY, Labels
from cartwheel.operators.shaping import densify, ratio
from cartwheel.session import ensure_checkpoint_dir


def basket(labels: Labels, items: str = "items") -> Column:
    """Distinct English major categories of an order's items, sorted by code point.

    A major category the dictionary lacks stops the job, naming it.
    """
    majors = F.array_distinct(F.transform(items, lambda x: x["major_category"]))
    return F.array_sort(F.array_distinct(F.transform(majors, lambda m: labels.translate(m, CATEGORY))))


def order_baskets(orders: DataFrame, labels: Labels) -> DataFrame:
    """One row per order: ``shard, categories, item_count``; computed inside each row."""
    keep = [c for c in ("shard",) if c in orders.columns]
    return orders.select(*keep, basket(labels).alias("categories"), "item_count")


def basket_histogram(orders: DataFrame, labels: Labels) -> DataFrame:
    """Orders per distinct basket: ``basket array<string>, orders bigint``.

    Orders without items keep an empty basket so that they still count
    towards the number of orders.
    """
    return orders.groupBy(basket(labels).alias("basket")).agg(F.count(F.lit(1)).alias("orders"))


def basket_histogram_of_items(items: DataFrame, labels: Labels, key: str = "_row") -> DataFrame:
    """Basket histogram of orders given as item rows (``key``, ``major_category``).

    Items of one order come from one task, so the grouping by ``key`` is
    combined map-side and shuffles one partial basket per order.
    """
    baskets = items.groupBy(key).agg(
        F.array_sort(F.collect_set(labels.translate(F.col("major_category"), CATEGORY))).alias("basket")
    )
    return baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("orders"))


def order_total(hist: DataFrame) -> Column:
    """N, the number of orders, as a scalar subquery over the histogram."""
    return hist.agg(F.coalesce(F.sum("orders"), F.lit(0)).cast("long")).scalar()


def category_counts(hist: DataFrame) -> DataFrame:
    """Orders whose basket holds each category: ``category, orders``."""
    return (
        hist.select(F.explode("basket").alias("category"), "orders")
        .groupBy("category")
        .agg(F.sum("orders").cast("long").alias("orders"))
    )


def category_pair_counts(hist: DataFrame) -> DataFrame:
    """Orders holding each ordered pair of categories, a category with itself included."""
    pairs = hist.select(F.explode("basket").alias("category_a"), "basket", "orders").select(
        "category_a", F.explode("basket").alias("category_b"), "orders"
    )
    return pairs.groupBy("category_a", "category_b").agg(F.sum("orders").cast("long").alias("orders"))


def category_metrics(hist: DataFrame, labels: Labels) -> DataFrame:
    """All ordered category pairs with counts, support and confidence.

    Columns: ``antecedent, consequent, both, antecedent_orders, support,
    confidence``.  Support is ``both / N``; confidence is ``both`` over the
    orders holding the antecedent (the pair of the antecedent with itself),
    0 when there are none.
    """
    pairs = category_pair_counts(hist).select(
        F.col("category_a").alias("antecedent"), F.col("category_b").alias("consequent"), F.col("orders").alias("both")
    )
    full = labels.grid(CATEGORY, CATEGORY, "antecedent", "consequent")
    dense = densify(pairs, full, ["antecedent", "consequent"], {"both": 0})
    own = F.max(F.when(F.col("antecedent") == F.col("consequent"), F.col("both"))).over(
        Window.partitionBy("antecedent")
    )
    n = order_total(hist)
    return dense.select(
        "antecedent",
        "consequent",
        "both",
        F.coalesce(own, F.lit(0)).alias("antecedent_orders"),
    ).select(
        "antecedent",
        "consequent",
        "both",
        "antecedent_orders",
        ratio(F.col("both"), n).alias("support"),
        ratio(F.col("both"), F.col("antecedent_orders")).alias("confidence"),
    )


def category_rules(
    metrics: DataFrame, min_support: float = 0.02, min_confidence: float = 0.5, include_self: bool = True
) -> DataFrame:
    """Category-to-category rules reaching both minimums (inclusive, unrounded)."""
    rules = metrics.filter((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence))
    if not include_self:
        rules = rules.filter(F.col("antecedent") != F.col("consequent"))
    return rules.select(
        F.col("antecedent").alias("Antecedent"),
        F.col("consequent").alias("Consequent"),
        F.col("support").alias("Support"),
        F.col("confidence").alias("Confidence"),
    ).orderBy("Antecedent", "Consequent")


def focus_associations(metrics: DataFrame, focus: str = "Electronics") -> DataFrame:
    """Support and confidence from ``focus`` to every other category, zeros kept."""
    return metrics.filter((F.col("antecedent") == focus) & (F.col("consequent") != focus)).select(
        F.col("consequent").alias("Category"),
        F.col("both").alias("orders_with_both"),
        F.col("support").alias("Support"),
        F.col("confidence").alias("Confidence"),
    )


def frequent_itemsets(hist: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Every non-empty category set held by at least ``min_support`` of all orders.

    A level-wise search over the basket histogram: level ``k`` pairs each
    distinct basket with the frequent ``k``-sets it holds, extends each set
    by one larger category of the basket, and keeps the extensions whose
    order count reaches the minimum.  Only frequent sets are ever extended,
    so the work follows the number of frequent sets rather than every subset
    of every basket.  Each level is checkpointed, which keeps the lineage
    short; the search stops at the first level with no frequent set.
    """
    ensure_checkpoint_dir(hist.sparkSession)
    n = hist.agg(F.coalesce(F.sum("orders"), F.lit(0))).first()[0]
    threshold = F.lit(min_support * n) if n else F.lit(1)
    baskets = hist.filter(F.size("basket") > 0).select("basket", "orders")
    level = baskets.select("basket", "orders", F.explode("basket").alias("item")).select(
        "basket", "orders", F.array("item").alias("itemset")
    )
    found = []
    while True:
        counted = level.groupBy("itemset").agg(F.sum("orders").cast("long").alias("orders"))
        frequent = counted.filter(F.col("orders") >= threshold).checkpoint(eager=True)
        if frequent.isEmpty():
            break
        found.append(frequent)
        held = level.join(F.broadcast(frequent.select("itemset")), "itemset", "left_semi")
        level = (
            held.select(
                "basket",
                "orders",
                "itemset",
                F.explode(F.filter("basket", lambda x: x > F.element_at("itemset", -1))).alias("item"),
            )
            .select("basket", "orders", F.concat("itemset", F.array("item")).alias("itemset"))
            .checkpoint(eager=True)
        )
    if not found:
        return hist.sparkSession.createDataFrame([], "itemset array<string>, size int, orders bigint, support double")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.select(
        "itemset",
        F.size("itemset").alias("size"),
        "orders",
        ratio(F.col("orders"), F.lit(n)).alias("support"),
    )


def multi_category_rules(itemsets: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Rules ``X -> y`` from frequent itemsets: ``X`` a non-empty set, ``y`` not in ``X``.

    Support is that of ``X ∪ {y}``; confidence divides its order count by that
    of ``X``, which is frequent too since it is a subset.
    """
    wide = itemsets.filter(F.col("size") >= 2)
    split = wide.select(
        F.explode("itemset").alias("consequent"), "itemset", F.col("orders").alias("both"), "support"
    ).select(
        F.array_remove("itemset", F.col("consequent")).alias("antecedent"), "consequent", "both", "support"
    )
    lhs = itemsets.select(F.col("itemset").alias("antecedent"), F.col("orders").alias("antecedent_orders"))
    rules = split.join(lhs, "antecedent", "inner").select(
        "antecedent", "consequent", "support", ratio(F.col("both"), F.col("antecedent_orders")).alias("confidence")
    )
    return rules.filter(F.col("confidence") >= min_confidence)
