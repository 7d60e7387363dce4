"""Cleaning jobs: flags, filters and the written, reported cleaning steps.

Jobs that write gather their report counts with ``DataFrame.observe`` while
writing, so each report costs no extra pass over the records.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import rules as R
from cartwheel.operators import cleaning as C
from cartwheel.plans import inputs
from cartwheel.session import fresh_dir
from cartwheel.sources.files import write_parquet

log = logging.getLogger("cartwheel.jobs")


def _observation(name: str) -> Observation:
    return Observation(f"{name}_{uuid.uuid4().hex[:8]}")


def drop_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Records with whole-row duplicates removed."""
    return C.drop_duplicate_rows(inputs.records(spark, folder))


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Records holding every required field."""
    return C.drop_missing(inputs.records(spark, folder))


def extract_json_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Records with the purchase average price and the login count added."""
    return C.extract_json_fields(inputs.records_to_parse(spark, folder))


def drop_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Records passing all six rules, with the extracted fields."""
    return C.drop_violations(C.extract_json_fields(inputs.records_to_parse(spark, folder)))


def outlier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Total rule hits, violating, undecided, removed and kept rows."""
    return C.outlier_report(C.extract_json_fields(inputs.records_to_parse(spark, folder)))


def flag_age_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """Records with an age below 0 or above 120."""
    return C.flag(inputs.records(spark, folder), R.rule_age_range(), "id", "age")


def flag_negative_income(spark: SparkSession, folder: str) -> DataFrame:
    """Records with a negative income."""
    return C.flag(inputs.records(spark, folder), R.rule_negative_income(), "id", "income")


def flag_negative_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose purchase document states a negative average price."""
    records = C.extract_json_fields(inputs.records_to_parse(spark, folder))
    return C.flag(records, R.rule_negative_avg_price(), "id", "purchase_avg_price")


def flag_negative_login_count(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose login document states a negative login count."""
    records = C.extract_json_fields(inputs.records_to_parse(spark, folder))
    return C.flag(records, R.rule_negative_login_count(), "id", "login_count")


def flag_registration_after_login(spark: SparkSession, folder: str) -> DataFrame:
    """Records registered on a later day than their last login."""
    return C.flag(inputs.records(spark, folder), R.rule_date_order(), "id", "registration_date", "last_login")


def flag_phone_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose phone number holds an ASCII letter."""
    return C.flag(inputs.records(spark, folder), R.rule_phone_letters(), "id", "phone_number")


def dedup_records(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the deduplicated records and report rows before, after and removed.

    One pass: equal rows are counted while they are merged, and both totals are
    observed behind the shuffle, where a task that runs again is not counted twice.
    """
    output = output or fresh_dir(spark, "dedup_records")
    seen = _observation("dedup")
    records = inputs.records(spark, folder)
    copies = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = copies.observe(seen, F.sum("_copies").alias("before"), F.count(F.lit(1)).alias("after"))
    write_parquet(copies.drop("_copies"), output)
    rows_before, rows_after = seen.get["before"] or 0, seen.get["after"]
    log.info("dedup: %d rows before, %d after, written to %s", rows_before, rows_after, output)
    return _report(
        spark,
        "rows_before bigint, rows_after bigint, removed_rows bigint, removed_share double",
        (rows_before, rows_after, rows_before - rows_after, _share(rows_before - rows_after, rows_before)),
    )


def drop_missing_records(spark: SparkSession, folder: str) -> DataFrame:
    """Report the nulls of each required column, then how many incomplete rows are dropped.

    The null counts and the incomplete count come from one aggregate.
    """
    records = inputs.records(spark, folder)
    C.require_columns(records)
    stats = records.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~C.complete(records)).alias("incomplete"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in C.REQUIRED],
    ).first()
    for c in C.REQUIRED:
        log.info("nulls in %s: %d", c, stats[f"null_{c}"])
    rows, removed = stats["rows"], stats["incomplete"]
    return _report(
        spark,
        "rows_before bigint, removed_rows bigint, rows_after bigint, removed_share double",
        (rows, removed, rows - removed, _share(removed, rows)),
    )


def outlier_cleaning(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the records passing all rules and report hits per rule.

    Per-rule hits, the input count and the kept count are observed during the
    single write.
    """
    output = output or fresh_dir(spark, "outlier_cleaning")
    rules = R.default_rules()
    names = list(rules)
    seen, kept = _observation("rules_in"), _observation("rules_out")
    parsed = C.extract_json_fields(inputs.records_to_parse(spark, folder)).observe(
        seen,
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(r).alias(f"r{i}") for i, r in enumerate(rules.values())],
    )
    clean = C.drop_violations(parsed, rules).observe(kept, F.count(F.lit(1)).alias("rows"))
    write_parquet(clean, output)
    m, rows_after = seen.get, kept.get["rows"]
    rows = m["rows"]
    hits = [m[f"r{i}"] for i in range(len(names))]
    log.info(
        "outliers: %d total hits; %d rows before, %d after, %d removed; written to %s",
        sum(hits), rows, rows_after, rows - rows_after, output,
    )
    return _report(
        spark,
        "rule string, hits bigint, hit_share double",
        *[(n, h, _share(h, rows)) for n, h in zip(names, hits)],
    )


def cleaning_chain(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Deduplicate, drop incomplete rows, drop rule violations; write and return the result.

    Completeness and rule outcomes are computed per row before the one
    deduplication shuffle; equal rows share them, so the rows removed at each
    stage are observed on the deduplicated rows during the write.
    """
    output = output or fresh_dir(spark, "cleaning_chain")
    records = inputs.records_to_parse(spark, folder)
    columns = records.columns
    rules = R.default_rules()
    stages = _observation("chain_stages")
    flagged = (
        C.extract_json_fields(records)
        .withColumn("_complete", C.complete(records))
        .withColumn("_valid", F.coalesce(~C.any_rule(rules), F.lit(False)))
    )
    derived = [c for c in flagged.columns if c not in columns]
    distinct = flagged.groupBy(*columns).agg(*[F.first(c).alias(c) for c in derived], F.count(F.lit(1)).alias("_copies"))
    distinct = distinct.observe(
        stages,
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct"),
        F.count_if("_complete").alias("complete"),
        F.count_if(F.col("_complete") & F.col("_valid")).alias("kept"),
    )
    write_parquet(distinct.filter(F.col("_complete") & F.col("_valid")).drop("_complete", "_valid", "_copies"), output)
    s = stages.get
    rows = s["rows"] or 0
    log.info(
        "cleaning chain: %d rows; %d removed as duplicates, %d as incomplete, %d by rules; %d kept in %s",
        rows, rows - s["distinct"], s["distinct"] - s["complete"], s["complete"] - s["kept"], s["kept"], output,
    )
    return spark.read.parquet(output)


def cleaning_rejects(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write and return the records that cleaning removes, with all reasons, for repair."""
    output = output or fresh_dir(spark, "cleaning_rejects")
    write_parquet(C.rejected_records(inputs.records_to_parse(spark, folder)), output)
    return spark.read.parquet(output)


def _share(part: int, whole: int):
    return part / whole if whole else None


def _report(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)

