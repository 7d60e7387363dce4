"""Profiling jobs over the customer records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import cleaning, profiling
from cartwheel.plans import inputs

log = logging.getLogger("cartwheel.jobs")


def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the records with type and nullability, in table order."""
    return profiling.schema_report(inputs.records(spark, folder))


def preview_records(spark: SparkSession, folder: str) -> DataFrame:
    """Five sample records, values unchanged."""
    return profiling.preview(inputs.records(spark, folder), 5)


def column_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Three example values of each required column, nulls shown as NULL."""
    return profiling.column_examples(inputs.records(spark, folder), cleaning.REQUIRED, 3)


def null_profile_all_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and share for every column, in one scan."""
    return profiling.null_profile(inputs.records(spark, folder)).select("column_name", "null_count", "null_share")


def records_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics per column; the schema and five sample rows are logged alongside."""
    records = inputs.records(spark, folder)
    for f in records.schema.fields:
        log.info("schema: %s %s nullable=%s", f.name, f.dataType.simpleString(), f.nullable)
    for row in profiling.preview(records, 5).collect():
        log.info("sample: %s", row)
    return profiling.describe_table(records)


def null_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the required columns exist, then profile their nulls; examples are logged.

    An absent column stops the job, naming every absent one, before any row
    is read.
    """
    records = inputs.records(spark, folder)
    cleaning.require_columns(records)
    for row in profiling.column_examples(records, cleaning.REQUIRED, 3).collect():
        log.info("example %s #%d: %s", row["column_name"], row["example_no"], row["example"])
    return profiling.null_profile(records, cleaning.REQUIRED)
