"""Catalog and enrichment jobs: from raw records and the catalog document to orders."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import cleaning as C
from cartwheel.operators import enrichment as E
from cartwheel.plans import inputs
from cartwheel.session import ensure_checkpoint_dir, fresh_dir, numbered, spread
from cartwheel.sources.files import read_orders_jsonl, scan_parquet_tree, write_jsonl, write_parquet

log = logging.getLogger("cartwheel.jobs")

CATALOG_COLUMNS = ["catalog_id", "position", "id", "category", "price"]


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product entry of the catalog document, with its position."""
    return inputs.catalog_entries(spark, folder).select(*CATALOG_COLUMNS)


def classify_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog entries with their major category, 其他 when unknown."""
    return inputs.classified_catalog(spark, folder).select(*CATALOG_COLUMNS, "major_category")


def index_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The product lookup: one row per id from its last listing."""
    return inputs.product_index(spark, folder)


def parse_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted purchase documents as item ids, payment, status and date."""
    return E.parse_purchases(inputs.records_to_parse(spark, folder))


def purchase_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose purchase document cannot become an order, with the reason."""
    return E.purchase_rejects(inputs.records_to_parse(spark, folder))


def matched_purchase_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchased item matching a catalog product, with the catalog's fields."""
    accepted = E.parse_purchases(inputs.records_to_parse(spark, folder))
    return E.matched_items(accepted, inputs.product_index(spark, folder), keep=["id"])


def purchase_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per enrichment outcome: order, no match or each reject reason."""
    return E.purchase_outcomes(inputs.numbered_records(spark, folder), inputs.product_index(spark, folder))


def enrich(spark: SparkSession, records: DataFrame, index: DataFrame, output: str) -> DataFrame:
    """Write orders as JSON Lines to ``output/orders`` and rejects to ``output/rejects``.

    Rejected records are kept as a dataset with their reason rather than
    printed, so none is lost however many there are.  The documents are
    parsed once into a checkpoint that both outputs read.  Returns the
    written orders.
    """
    ensure_checkpoint_dir(spark)
    parsed = E.parsed_purchases(records).checkpoint(eager=True)
    write_parquet(E.rejects_of(parsed), f"{output}/rejects")
    write_jsonl(E.orders_of(parsed, index), f"{output}/orders")
    log.info("enrichment written to %s/orders, rejects to %s/rejects", output, output)
    return read_orders_jsonl(spark, f"{output}/orders")


def order_enrichment(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Turn every record below the records folder into an order of matched products."""
    output = output or fresh_dir(spark, "order_enrichment")
    records = spread(numbered(scan_parquet_tree(spark, f"{folder.rstrip('/')}/user_records.parquet")))
    return enrich(spark, records, inputs.product_index(spark, folder), output)


def clean_then_enrich_orders(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Clean the records, write them, then enrich the written records into orders.

    Writing the cleaned records cuts the lineage, so the enrichment reads a
    stable table instead of recomputing the deduplication shuffle.
    """
    output = output or fresh_dir(spark, "clean_then_enrich")
    write_parquet(C.clean_records(inputs.records_to_parse(spark, folder)), f"{output}/clean_records")
    cleaned = spark.read.parquet(f"{output}/clean_records")
    return enrich(spark, cleaned, inputs.product_index(spark, folder), output)


def records_matched_items(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """Matched items of the raw records with their order's payment, status and date.

    Every matched item belongs to an order, so item-level counts need no
    regrouping into orders.  ``keep=["_row"]`` adds a per-record key for
    callers that regroup items by order.
    """
    accepted = (
        E.with_purchase(inputs.numbered_records(spark, folder))
        .filter(F.col("purchase.reason").isNull())
        .select(
            "_row",
            "purchase.item_ids",
            "purchase.payment_method",
            "purchase.payment_status",
            "purchase.purchase_date",
        )
    )
    fields = ["payment_method", "payment_status", "purchase_date", *(keep or [])]
    return E.matched_items(accepted, inputs.product_index(spark, folder), keep=fields)
