"""Catalog classification and the product lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


OTHER = "其他"  # the major category given to a minor category the taxonomy lacks
# Taxonomies up to this size are applied as an in-row literal map; larger ones by a join.
MAX_TAXONOMY_MAP = 10_000


def taxonomy(category_map: DataFrame) -> DataFrame:
    """``minor_category -> major_category``; a minor listed twice takes its highest ``entry_no``."""
    return category_map.groupBy("minor_category").agg(
        F.max_by("major_category", "entry_no").alias("major_category")
    )


def classify_catalog(
    entries: DataFrame, category_map: DataFrame, default: str = OTHER, max_map_entries: int = MAX_TAXONOMY_MAP
) -> DataFrame:
    """Add ``major_category`` to each catalog entry by exact match on its category.

    Case, spaces and full-width forms matter.  A null or unknown category
    gets ``default``.  A taxonomy of bounded size becomes a literal map
    applied inside each row; a larger one is joined.
    """
    tax = taxonomy(category_map)
    rows = tax.limit(max_map_entries + 1).collect()
    if len(rows) <= max_map_entries:
        pairs = sorted((r["minor_category"], r["major_category"]) for r in rows if r["minor_category"] is not None)
        mapping = F.create_map(*[F.lit(x) for pair in pairs for x in pair]) if pairs else None
        major = F.try_element_at(mapping, F.col("category")) if mapping is not None else F.lit(None)
        return entries.withColumn("major_category", F.coalesce(major, F.lit(default)))
    named = tax.select(F.col("minor_category").alias("_minor"), F.col("major_category").alias("_major"))
    joined = entries.join(named, entries["category"] == named["_minor"], "left")
    return joined.withColumn("major_category", F.coalesce(F.col("_major"), F.lit(default))).drop("_minor", "_major")


def index_catalog(classified: DataFrame) -> DataFrame:
    """One row per non-null product id, from its last listing.

    The last listing is the one at the highest position (documents ordered by
    ``catalog_id``); whatever earlier listings said is replaced.
    """
    order = F.struct(*[F.col(c) for c in ("catalog_id", "position") if c in classified.columns])
    latest = classified.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct("category", "price", "major_category"), order).alias("p")
    )
    return latest.select("id", "p.category", "p.price", "p.major_category")
