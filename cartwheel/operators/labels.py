"""Label dictionaries: Chinese labels to English display names, by kind.

The dictionary table has columns ``label, kind, english`` with kinds
``category`` (major categories), ``payment`` (payment methods) and ``refund``
(refund states).  A dictionary is configuration: it is read once and turned into
a literal, so that translation happens inside each row, with no join and no
shuffle.  The literal is a list of small maps, one for each checksum of a label
modulo their number, so a lookup costs the same in a dictionary of eight labels
and in one of a hundred thousand.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CATEGORY = "category"
PAYMENT = "payment"
REFUND = "refund"

# Labels that share one of a dictionary's maps, on average.
LABELS_PER_MAP = 8


class Labels:
    """The label dictionaries of one ``label_names`` table, read once.

    Rows with a null are passed over.  There is no limit on the number of labels but
    the session's ``spark.driver.maxResultSize``.
    """

    def __init__(self, label_names: DataFrame):
        self.spark: SparkSession = label_names.sparkSession
        self.by_kind: dict[str, dict[str, str]] = {}
        for r in label_names.select("label", "kind", "english").dropna().collect():
            self.by_kind.setdefault(r["kind"], {})[r["label"]] = r["english"]

    def names(self, kind: str) -> list[str]:
        """Sorted English names of one kind."""
        return sorted(set(self.by_kind.get(kind, {}).values()))

    def translate(self, label: Column, kind: str, strict: bool = True) -> Column:
        """English name of ``label``; a missing label stops the job naming it, or gives null."""
        english = looked_up(self.by_kind.get(kind, {}), label)
        if not strict:
            return english
        return F.when(english.isNotNull(), english).otherwise(unknown_label(kind, label))

    def to_label(self, english: Column, kind: str) -> Column:
        """The dictionary label whose English name is ``english``."""
        return looked_up({v: k for k, v in sorted(self.by_kind.get(kind, {}).items())}, english)

    def grid(self, row_kind: str, col_kind: str, row: str, col: str) -> DataFrame:
        """Every pair of an English name of ``row_kind`` with one of ``col_kind``."""
        side = lambda kind, name: F.explode(F.from_json(F.lit(json.dumps(self.names(kind))), "array<string>")).alias(name)
        return self.spark.range(0, 1, 1, 1).select(side(row_kind, row)).select(row, side(col_kind, col))


def looked_up(entries: dict[str, str], text: Column) -> Column:
    """The value of ``entries`` for ``text``, null when there is none."""
    maps: list[dict[str, str]] = [{} for _ in range(len(entries) // LABELS_PER_MAP + 1)]
    for key, value in entries.items():
        maps[zlib.crc32(key.encode()) % len(maps)][key] = value
    literal = F.from_json(F.lit(json.dumps(maps)), "array<map<string,string>>")  # folded once, when the query is planned
    return F.try_element_at(F.get(literal, F.crc32(text.cast("binary")) % len(maps)), text)


def unknown_label(kind: str, label: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"unknown {kind} label: "), F.coalesce(label, F.lit("NULL"))))
