"""Reading a record's purchase document: acceptance, reject reasons and fields.

A document is accepted when it is exactly one JSON value, that value is an
object, its ``items`` key holds an array and every element of the array is an
object with an ``id`` key.  Rejected documents get the first reason that
applies, in this order: ``null_document``, ``invalid_json``,
``not_an_object``, ``no_items``, ``item_without_id``.

The parse is staged over projections (document, then items) so that each
expensive step runs once per row even though later steps refer to it several
times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.json_values import (
    computed_once,
    integral_number,
    is_object_text,
    json_text,
    with_json_document,
)

REASONS = ("null_document", "invalid_json", "not_an_object", "no_items", "item_without_id")

_TEMP = ["_pdoc", "_pitems", "_pfields"]


def with_purchase(records: DataFrame, column: str = "purchase_history", out: str = "purchase") -> DataFrame:
    """Add ``out``: ``struct<reason, item_ids, payment_method, payment_status, purchase_date>``.

    ``reason`` is null for an accepted document.  ``item_ids`` keeps one entry
    per element of ``items``: the id when it is an integral JSON number, else
    null.  The three text fields are null unless the document holds a string.

    ``items`` is read as ``array<struct<id: variant>>``: an element that is
    not an object reads as null, an object without ``id`` as a null field,
    and ``"id": null`` as a JSON null, which keeps those cases apart.
    """
    text = F.col(column)
    staged = with_json_document(records, column, "_pdoc")
    staged = staged.withColumn("_pitems", F.try_variant_get("_pdoc", "$.items", "array<struct<id:variant>>"))
    staged = staged.withColumn(
        "_pfields",
        F.try_variant_get(
            "_pdoc", "$", "struct<payment_method:variant,payment_status:variant,purchase_date:variant>"
        ),
    )
    reason = (
        F.when(text.isNull(), F.lit("null_document"))
        .when(F.col("_pdoc").isNull(), F.lit("invalid_json"))
        .when(~is_object_text(text), F.lit("not_an_object"))
        .when(F.col("_pitems").isNull(), F.lit("no_items"))
        .when(F.exists("_pitems", lambda e: e.isNull() | e["id"].isNull()), F.lit("item_without_id"))
    )
    parsed = F.struct(
        reason.alias("reason"),
        F.transform("_pitems", lambda e: integral_number(e["id"])).alias("item_ids"),
        json_text(F.col("_pfields.payment_method")).alias("payment_method"),
        json_text(F.col("_pfields.payment_status")).alias("payment_status"),
        json_text(F.col("_pfields.purchase_date")).alias("purchase_date"),
    )
    return staged.withColumn(out, computed_once(parsed)).drop(*_TEMP)
