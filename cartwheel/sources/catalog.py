"""The product catalog: one JSON document per row, turned into one row per listed entry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, VariantType

from cartwheel.functions.json_values import integral_number, json_number, json_text

# Explicit schema of a catalog document: entries are kept as variants so that an
# id written as 5.0, "5" or null can be told apart, as the lookup requires.
CATALOG_SCHEMA = StructType(
    [
        StructField("catalog_version", StringType()),
        StructField("products", ArrayType(VariantType())),
    ]
)


def read_catalog(catalog_docs: DataFrame, body: str = "body") -> DataFrame:
    """One row per element of each document's ``products`` array.

    Returns ``catalog_id, position, id, category, price`` (plus
    ``published_at`` when present) where ``position`` is the 0-based index of
    the entry in its document.  ``id`` is kept only when it is an integral JSON
    number, ``category`` is the text exactly as written, ``price`` a number.
    A document that is not complete JSON stops the job.
    """
    products = F.from_json(F.col(body), CATALOG_SCHEMA, {"mode": "FAILFAST"}).getField("products")
    keep = [c for c in ("catalog_id", "published_at") if c in catalog_docs.columns]
    exploded = catalog_docs.select(*keep, F.posexplode(products).alias("position", "entry"))
    entry = F.col("entry")
    return exploded.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        integral_number(F.try_variant_get(entry, "$.id", "variant")).alias("id"),
        json_text(F.try_variant_get(entry, "$.category", "variant")).alias("category"),
        json_number(F.try_variant_get(entry, "$.price", "variant")).alias("price"),
    )
