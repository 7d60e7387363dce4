"""Enrichment: customer records' purchase documents into orders of catalog products.

Each record is one order candidate, so identical records give separate
orders.  Item ids are exploded with their positions, matched to the product
lookup with an equi-join (broadcast when the lookup's size is proven small,
a shuffle join with adaptive skew splitting otherwise) and nested back in
their original order.  The regrouping key is a per-row id assigned before the
explode; all items of one record leave the same task, and map-side
aggregation nests them before the shuffle, so the shuffle moves one row per
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.purchase import REASONS
from cartwheel.functions.purchase import with_purchase as _with_purchase
from cartwheel.operators.shaping import densify
from cartwheel.session import broadcast_if_small, ensure_checkpoint_dir, row_id

# Upper bound on products for a broadcast lookup (about 100 bytes each).
MAX_BROADCAST_PRODUCTS = 2_000_000

def with_purchase(records: DataFrame, column: str = "purchase_history") -> DataFrame:
    """Add ``purchase``, the parsed document struct (see :mod:`cartwheel.functions.purchase`)."""
    return _with_purchase(records, column)


def parse_purchases(records: DataFrame, column: str = "purchase_history") -> DataFrame:
    """Accepted records: ``id, item_ids, payment_method, payment_status, purchase_date``."""
    parsed = with_purchase(records, column)
    return parsed.filter(F.col("purchase.reason").isNull()).select(
        "id", "purchase.item_ids", "purchase.payment_method", "purchase.payment_status", "purchase.purchase_date"
    )


def purchase_rejects(records: DataFrame, column: str = "purchase_history") -> DataFrame:
    """Records whose purchase document is not accepted, with the reason."""
    parsed = with_purchase(records, column)
    return parsed.filter(F.col("purchase.reason").isNotNull()).select(
        "id", column, F.col("purchase.reason").alias("reason")
    )


def lookup(index: DataFrame, max_rows: int = MAX_BROADCAST_PRODUCTS) -> DataFrame:
    """The product lookup, hinted for broadcast only below ``max_rows`` products.

    The lookup is checkpointed first, so the catalog document is parsed once
    for both the size check and the join.
    """
    ensure_checkpoint_dir(index.sparkSession)
    stored = index.select(F.col("id").alias("product_id"), "category", "price", "major_category").checkpoint(eager=True)
    return broadcast_if_small(stored, max_rows)


def matched_items(
    accepted: DataFrame, index: DataFrame, keep: list[str] | None = None, max_broadcast: int = MAX_BROADCAST_PRODUCTS
) -> DataFrame:
    """One row per item id of an accepted record that equals a catalog id.

    Columns: ``keep`` columns, ``item_pos`` (0-based among all the record's
    items), ``product_id`` and the catalog's ``category, price, major_category``.
    """
    return join_products(accepted, lookup(index, max_broadcast), keep)


def join_products(accepted: DataFrame, products: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """:func:`matched_items` with a product table that :func:`lookup` has prepared."""
    keep = keep or []
    exploded = accepted.select(*keep, F.posexplode("item_ids").alias("item_pos", "product_id")).filter(
        F.col("product_id").isNotNull()
    )
    return exploded.join(products, "product_id", "inner").select(
        *keep, F.col("item_pos").cast("int").alias("item_pos"), "product_id", "category", "price", "major_category"
    )


def parsed_purchases(records: DataFrame, column: str = "purchase_history") -> DataFrame:
    """One row per record: ``_row`` key, ``id``, the reject ``reason`` and the parsed fields.

    The document text is kept only for rejected rows, which need it; this is
    the one parse that :func:`rejects_of` and :func:`orders_of` share.
    """
    parsed = with_purchase(records, column)
    return parsed.select(
        row_id(records).alias("_row"),
        "id",
        F.when(F.col("purchase.reason").isNotNull(), F.col(column)).alias(column),
        "purchase.reason",
        "purchase.item_ids",
        "purchase.payment_method",
        "purchase.payment_status",
        "purchase.purchase_date",
    )


def rejects_of(parsed: DataFrame, column: str = "purchase_history") -> DataFrame:
    """The rejected rows of :func:`parsed_purchases`: ``id``, the document and the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("id", column, "reason")


def orders_of(parsed: DataFrame, index: DataFrame, max_broadcast: int = MAX_BROADCAST_PRODUCTS) -> DataFrame:
    """Orders from the accepted rows of :func:`parsed_purchases` (see :func:`build_orders`)."""
    return nested_orders(parsed, lookup(index, max_broadcast))


def nested_orders(parsed: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`orders_of` with a product table that :func:`lookup` has prepared, for jobs that work in batches."""
    fields = ["_row", "payment_method", "payment_status", "purchase_date"]
    accepted = parsed.filter(F.col("reason").isNull()).select(*fields, "item_ids")
    matched = join_products(accepted, products, keep=fields)
    nested = matched.groupBy(*fields).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "item_pos",
                    F.struct(
                        "category", "price", "major_category", F.col("product_id").alias("id")
                    ).alias("item"),
                )
            )
        ).alias("_items")
    )
    return nested.select(
        F.transform("_items", lambda x: x["item"]).alias("items"),
        "payment_method",
        "payment_status",
        "purchase_date",
        F.size("_items").alias("item_count"),
    )


def build_orders(
    records: DataFrame, index: DataFrame, column: str = "purchase_history", max_broadcast: int = MAX_BROADCAST_PRODUCTS
) -> DataFrame:
    """Orders from accepted records having at least one catalog match.

    ``items`` holds the matched items in their original order with the
    catalog's category, price and major category; repeated items are kept.
    """
    return orders_of(parsed_purchases(records, column), index, max_broadcast)


def purchase_outcomes(records: DataFrame, index: DataFrame, column: str = "purchase_history") -> DataFrame:
    """How each record fares: ``order``, ``no_match`` or its reject reason; all outcomes present.

    One parse: item ids are exploded (keeping records without any), left-joined
    to the lookup, and folded back per record into whether anything matched;
    each record's items leave one task, so the fold is combined map-side and
    shuffles one small row per record.
    """
    parsed = with_purchase(records, column).select(
        row_id(records).alias("_row"), "purchase.reason", "purchase.item_ids"
    )
    ids = parsed.select("_row", "reason", F.explode_outer("item_ids").alias("product_id"))
    hits = lookup(index).select("product_id", F.lit(True).alias("_hit"))
    per_record = (
        ids.join(hits, "product_id", "left")
        .groupBy("_row", "reason")
        .agg(F.max(F.coalesce("_hit", F.lit(False))).alias("_hit"))
    )
    outcome = F.coalesce(F.col("reason"), F.when(F.col("_hit"), F.lit("order")).otherwise(F.lit("no_match")))
    counts = per_record.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("records"))
    outcomes = records.sparkSession.createDataFrame([(o,) for o in ("order", "no_match", *REASONS)], "outcome string")
    return densify(counts, outcomes, ["outcome"], {"records": 0})
