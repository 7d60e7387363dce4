"""Cleaning customer records: duplicates, incomplete rows and rule violations.

Every report is one aggregate over one scan; the counts of a write are
gathered with ``DataFrame.observe`` during the write itself.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cartwheel.functions.json_values import computed_once, number_or_decimal_text, truncated_int, with_json_document
from cartwheel.functions.rules import default_rules

# The fields a record must hold to be usable.
REQUIRED = ["id", "age", "income", "gender", "registration_date", "last_login", "purchase_history"]


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double, null when ``whole`` is 0."""
    return F.when(whole > 0, part.cast("double") / whole.cast("double"))


def require_columns(df: DataFrame, columns=REQUIRED) -> None:
    """Stop, naming every absent column (case-sensitive), before any row is read."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def complete(df: DataFrame, columns=REQUIRED) -> Column:
    """True when none of ``columns`` is null and no floating column among them is NaN."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    tests = [F.col(c).isNotNull() for c in columns]
    tests += [~F.isnan(F.col(c)) for c in columns if c in floating]
    return reduce(lambda a, b: a & b, tests)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one; null equals null and NaN equals NaN."""
    return df.dropDuplicates()


def dedup_report(df: DataFrame) -> DataFrame:
    """``rows_before, rows_after, removed_rows, removed_share`` of :func:`drop_duplicate_rows`.

    One shuffle: rows are counted per distinct row (combined map-side), then
    both totals come from those counts.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    stats = per_row.agg(F.sum("_copies").alias("rows_before"), F.count(F.lit(1)).alias("rows_after"))
    return stats.select(
        F.coalesce(F.col("rows_before"), F.lit(0)).cast("long").alias("rows_before"),
        "rows_after",
        (F.coalesce(F.col("rows_before"), F.lit(0)) - F.col("rows_after")).cast("long").alias("removed_rows"),
        share(F.col("rows_before") - F.col("rows_after"), F.col("rows_before")).alias("removed_share"),
    )


def drop_missing(df: DataFrame, columns=REQUIRED) -> DataFrame:
    """Rows holding every required field (NaN income counts as missing)."""
    return df.filter(complete(df, columns))


def missing_report(df: DataFrame, columns=REQUIRED) -> DataFrame:
    """``rows_before, removed_rows, rows_after, removed_share`` of :func:`drop_missing`."""
    stats = df.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(~complete(df, columns)).alias("removed_rows"),
    )
    return stats.select(
        "rows_before",
        "removed_rows",
        (F.col("rows_before") - F.col("removed_rows")).alias("rows_after"),
        share(F.col("removed_rows"), F.col("rows_before")).alias("removed_share"),
    )


def extract_json_fields(df: DataFrame) -> DataFrame:
    """Add ``purchase_avg_price`` (double) and ``login_count`` (int) from the embedded documents.

    A field is read only from a document that is exactly one JSON object, as
    a number or as a string holding a plain decimal number; the login count
    is truncated toward zero.  Anything else gives null.
    """
    staged = with_json_document(df, "purchase_history", "_purchase_doc", objects_only=True)
    staged = with_json_document(staged, "login_history", "_login_doc", objects_only=True)
    staged = staged.withColumns(
        {
            "_avg_price": F.try_variant_get("_purchase_doc", "$.avg_price", "variant"),
            "_login_count": F.try_variant_get("_login_doc", "$.login_count", "variant"),
        }
    )
    return staged.withColumns(
        {
            "purchase_avg_price": computed_once(number_or_decimal_text(F.col("_avg_price"))),
            "login_count": computed_once(truncated_int(F.col("_login_count"))),
        }
    ).drop("_purchase_doc", "_login_doc", "_avg_price", "_login_count")


def any_rule(rules: dict[str, Column]) -> Column:
    """OR of all rules: true when one is true, null when none is true but one is undecided."""
    return reduce(or_, rules.values())


def flag(df: DataFrame, rule: Column, *columns: str) -> DataFrame:
    """Rows for which ``rule`` is true (undecided rows are not flagged)."""
    return df.filter(rule).select(*columns)


def drop_violations(df: DataFrame, rules: dict[str, Column] | None = None, on_unknown: str = "drop") -> DataFrame:
    """Rows for which every rule is decided and false.

    ``df`` must already carry the extracted fields.  With
    ``on_unknown="keep"`` an undecided rule counts as passed.
    """
    rules = rules or default_rules()
    if on_unknown == "keep":
        rules = {k: F.coalesce(v, F.lit(False)) for k, v in rules.items()}
    return df.filter(~any_rule(rules))


def rule_violation_counts(df: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Per rule: ``rule, hits, hit_share``; a row can hit several rules."""
    rules = rules or default_rules()
    names = list(rules)
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(rule).alias(f"_r{i}") for i, rule in enumerate(rules.values())],
    )
    stacked = stats.select(
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(n).alias("rule"), F.col(f"_r{i}").alias("hits")) for i, n in enumerate(names)])
        ).alias("r"),
    )
    return stacked.select(
        "r.rule", F.col("r.hits").alias("hits"), share(F.col("r.hits"), F.col("_rows")).alias("hit_share")
    )


def outlier_report(df: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """One row: rows before, total rule hits, violating, undecided, removed and kept rows."""
    rules = rules or default_rules()
    combined = any_rule(rules)
    stats = df.agg(
        F.count(F.lit(1)).alias("rows_before"),
        reduce(lambda a, b: a + b, [F.count_if(r) for r in rules.values()]).alias("total_hits"),
        F.count_if(combined).alias("violating_rows"),
        F.count_if(combined.isNull()).alias("unknown_rows"),
    )
    return stats.select(
        "rows_before",
        "total_hits",
        "violating_rows",
        "unknown_rows",
        (F.col("violating_rows") + F.col("unknown_rows")).alias("removed_rows"),
        (F.col("rows_before") - F.col("violating_rows") - F.col("unknown_rows")).alias("rows_after"),
        share(F.col("total_hits"), F.col("rows_before")).alias("total_hit_share"),
    )


def clean_records(df: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Distinct complete records passing every rule, with the two extracted fields.

    The two filters look at one row at a time, so they run before the
    deduplication shuffle and only surviving rows are shuffled.
    """
    kept = drop_violations(extract_json_fields(drop_missing(df)), rules)
    return kept.dropDuplicates(df.columns)


def rejected_records(df: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """The distinct records that :func:`clean_records` does not keep, with every reason.

    Added are three lists, empty rather than null: ``missing`` names the required
    columns without a value, ``violated`` the rules that the record breaks, and
    ``undecided`` those that cannot be tested because a value is missing or unreadable.
    """
    rules = rules or default_rules()
    named = lambda tests: F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in tests.items())))
    reasons = {
        "missing": named({c: ~complete(df, [c]) for c in REQUIRED}),
        "violated": named(rules),
        "undecided": named({name: rule.isNull() for name, rule in rules.items()}),
    }
    judged = extract_json_fields(df).withColumns(reasons).select(*df.columns, *reasons)
    removed = judged.where((F.size("missing") > 0) | (F.size("violated") > 0) | (F.size("undecided") > 0))
    return removed.dropDuplicates(df.columns)
