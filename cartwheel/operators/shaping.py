"""Result shaping: dense tables over label domains, wide matrices and published reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def densify(sparse: DataFrame, full: DataFrame, keys: list[str], fill: dict[str, object]) -> DataFrame:
    """Complete ``sparse`` over every key combination of ``full``, filling the gaps.

    ``full`` comes from the configured label domains, so labels never seen in
    the data still get a row.  ``sparse`` is an aggregate over those same
    domains, so its size is bounded by ``full`` and it is broadcast.
    """
    out = full.join(F.broadcast(sparse), keys, "left")
    return out.fillna(fill) if fill else out


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, 0 when the denominator is 0 or missing."""
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double")).otherwise(
        F.lit(0.0)
    )


def to_matrix(long: DataFrame, row: str, column: str, value: str, columns: list[str]) -> DataFrame:
    """Wide table: one row per ``row`` value (named ``label``), one column per ``columns`` entry.

    Both axes are sorted by name; the column values are given, so the pivot
    needs no extra pass to discover them.
    """
    wide = long.groupBy(F.col(row).alias("label")).pivot(column, sorted(columns)).agg(F.first(value))
    return wide.select("label", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in sorted(columns)])


def percent(value: Column, decimals: int) -> Column:
    """A fraction written as a percentage with ``decimals`` decimals, e.g. ``22.24%``."""
    return F.format_string(f"%.{decimals}f%%", value * 100.0)


def association_report(
    metrics: DataFrame, labels, attribute: str, kind: str, header: str, category_kind: str = "category"
) -> DataFrame:
    """The published layout of an association table.

    Chinese labels of the category (``商品类别``) and of ``attribute``
    (column ``header``), support as a percentage with two decimals and
    confidence as a whole percentage, highest support first.
    """
    named = metrics.select(
        "*",
        labels.to_label(F.col("category"), category_kind).alias("商品类别"),
        labels.to_label(F.col(attribute), kind).alias(header),
    )
    return named.orderBy(F.desc("support"), "商品类别", header).select(
        "商品类别",
        header,
        percent(F.col("support"), 2).alias("支持度(%)"),
        percent(F.col("confidence"), 0).alias("置信度(%)"),
    )
