"""Jobs about single customers, from cleaned records and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import cleaning as C
from cartwheel.operators import customers as K
from cartwheel.operators import enrichment as E
from cartwheel.operators import pairs as P
from cartwheel.operators.labels import Labels
from cartwheel.plans import inputs
from cartwheel.session import fresh_dir, numbered
from cartwheel.sources.files import write_parquet


def purchased_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every item that cleaned records purchased, with its order and customer.

    The purchases are written once, without the other columns; numbering the orders
    on what is read back gives each the same number whenever a task runs again.
    """
    # Made distinct first, the records move once: that shuffle also spreads them for parsing,
    # and cleaning finds equal ones together.
    clean = C.clean_records(C.drop_duplicate_rows(C.drop_missing(inputs.records(spark, folder))))
    purchases = E.parse_purchases(clean).select("id", "item_ids", "payment_status", "purchase_date")
    stored = fresh_dir(spark, "purchases")
    write_parquet(purchases, stored)
    orders = numbered(spark.read.schema(purchases.schema).parquet(stored))
    return E.matched_items(orders, inputs.product_index(spark, folder), keep=["_row", "id", "payment_status", "purchase_date"])


def customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """How often, how recently and for how much every customer buys."""
    return K.customer_value(purchased_items(spark, folder))


def category_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers buy one category and, on a later day, another."""
    return K.category_sequences(purchased_items(spark, folder), Labels(inputs.label_names(spark, folder)))


def customer_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products to offer each customer next, from what is bought together."""
    return K.recommendations(purchased_items(spark, folder), P.related_products(inputs.orders(spark, folder), 10), 10)


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """The share of each month's new customers that buys again in every later month."""
    return K.retention_cohorts(purchased_items(spark, folder))


def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One current profile per customer, merged from all of the customer's records."""
    return K.customer_profiles(inputs.records(spark, folder))
