"""Loading the input tables of a folder, and the derived catalog lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators.catalog import classify_catalog, index_catalog
from cartwheel.sources.catalog import read_catalog
from cartwheel.session import numbered, spread
from cartwheel.sources.files import load_table


def records(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "user_records")


def records_to_parse(spark: SparkSession, folder: str) -> DataFrame:
    """The records spread over the cluster's cores, for jobs that parse their JSON documents."""
    return spread(records(spark, folder))


def numbered_records(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`records_to_parse` with a number for each record, for jobs that take records apart and regroup them."""
    return spread(numbered(records(spark, folder)))


def orders(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "enriched_orders")


def label_names(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "label_names")


def category_map(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "category_map")


def catalog_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_catalog(load_table(spark, folder, "product_catalog"))


def classified_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return classify_catalog(catalog_entries(spark, folder), category_map(spark, folder))


def product_index(spark: SparkSession, folder: str) -> DataFrame:
    return index_catalog(classified_catalog(spark, folder))
