"""Strict reads of embedded JSON documents, built from Spark's variant functions.

``try_parse_json`` stops after the first complete value and ignores what
follows.  A document is only accepted here when it is *exactly one* JSON value
with white space around it, which is decided by parsing it inside an array:
``[T,null]`` must hold exactly two elements, and when ``T`` itself contains
``null`` (the only way to forge that shape) ``[T]`` must hold exactly one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON white space is space, tab, line feed and carriage return; a document that
# is one object therefore starts with "{" after such characters.
_OBJECT_START = r"^[ \t\n\r]*\{"
# A string holding a plain decimal number: optional sign, digits, optional fraction.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Spark type names of the variant scalars that are JSON numbers.
_NUMBER_KIND = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"
_INTEGER_OR_DECIMAL_KIND = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL)"


def _array(text_with_brackets: Column) -> Column:
    return F.try_variant_get(F.try_parse_json(text_with_brackets), "$", "array<variant>")


def computed_once(expr: Column) -> Column:
    """``expr``, kept in its own projection so that it is evaluated once per row.

    Catalyst moves filters below projections by substituting each projected
    expression into the filter, so an expensive expression (a JSON parse) that
    a later filter refers to would be evaluated again there, and the filter
    could even move below a repartition meant to spread the work.  Tying the
    value to the nondeterministic partition id keeps filters above the
    projection; the value itself is unchanged.
    """
    return F.when(F.spark_partition_id() >= 0, expr)


def json_candidates(text: Column) -> Column:
    """Parse ``[T,null]``: the one full parse of ``text`` that :func:`single_json` inspects."""
    return _array(F.concat(F.lit("["), text, F.lit(",null]")))


def single_json(text: Column, candidates: Column) -> Column:
    """The variant of ``text`` when it is exactly one JSON value, given :func:`json_candidates`."""
    # Only text containing "null" can forge the [T,null] shape; it is parsed a second time as [T].
    single = _array(F.concat(F.lit("["), text, F.lit("]")))
    no_forgery = F.when(~text.contains("null"), F.lit(True)).otherwise(F.size(single) == 1)
    exactly_one = (F.size(candidates) == 2) & F.is_variant_null(F.try_element_at(candidates, F.lit(2)))
    return F.when(exactly_one & no_forgery, F.try_element_at(candidates, F.lit(1)))


def strict_json(text: Column) -> Column:
    """The variant of ``text`` when it is exactly one JSON value, else null."""
    return single_json(text, json_candidates(text))


def with_json_document(df: DataFrame, text: str, out: str, objects_only: bool = False) -> DataFrame:
    """Add ``out``, the strict variant of column ``text``, parsing each row once.

    With ``objects_only`` a value that is not a JSON object gives null.
    """
    staged = df.withColumn(f"_{out}_candidates", computed_once(json_candidates(F.col(text))))
    value = single_json(F.col(text), F.col(f"_{out}_candidates"))
    if objects_only:
        value = F.when(is_object_text(F.col(text)), value)
    return staged.withColumn(out, value).drop(f"_{out}_candidates")


def is_object_text(text: Column) -> Column:
    """True when the (already validated) document text is a JSON object."""
    return text.rlike(_OBJECT_START)


def variant_kind(value: Column) -> Column:
    """Spark's type name of a variant scalar, e.g. ``BIGINT``, ``DECIMAL(3,1)``, ``STRING``."""
    return F.schema_of_variant(value)


def is_json_number(value: Column) -> Column:
    return variant_kind(value).rlike(_NUMBER_KIND)


def json_number(value: Column) -> Column:
    """A JSON number as a double; null for any other JSON value or a missing one."""
    return F.when(is_json_number(value), F.try_variant_get(value, "$", "double"))


def json_text(value: Column) -> Column:
    """A JSON string exactly as written; null for any other JSON value or a missing one."""
    return F.when(variant_kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def integral_number(value: Column) -> Column:
    """A JSON number with an integral value (``5`` or ``5.0``) as a bigint, else null.

    Strings such as ``"5"``, booleans, fractions and numbers outside the bigint
    range give null.
    """
    as_long = F.try_variant_get(value, "$", "bigint")
    as_double = F.try_variant_get(value, "$", "double")
    return F.when(is_json_number(value) & (as_double == as_long), as_long)


def number_or_decimal_text(value: Column) -> Column:
    """A JSON number, or a JSON string holding a plain decimal number, as a double."""
    text = json_text(value)
    return F.when(is_json_number(value), F.try_variant_get(value, "$", "double")).when(
        text.rlike(_DECIMAL_TEXT), text.try_cast("double")
    )


def truncated_int(value: Column) -> Column:
    """A number or decimal text truncated toward zero to an int.

    ``-0.5`` gives 0, ``3.7`` gives 3 and ``"12"`` gives 12.  Exponent
    notation, other text and values outside the int range give null.
    """
    kind = variant_kind(value)
    digits = F.when(kind.rlike(_INTEGER_OR_DECIMAL_KIND) | (kind == "STRING"), F.try_variant_get(value, "$", "string"))
    exact = F.when(digits.rlike(_DECIMAL_TEXT), digits.try_cast("decimal(38,18)"))
    return exact.try_cast("int")
