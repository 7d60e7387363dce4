"""Benchmark passages in documents, found by winnowed fingerprints.

A text is fingerprinted by the smallest hash among the k-grams of every run of
``window`` words.  Two texts that share such a run share its fingerprint, so a
join of fingerprints misses none.  The documents it finds are then extended:
their runs are compared whole with those of the benchmark, and the words that
equal runs cover are hit.  Everything is built from Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.components import stored
from cartwheel.llm.text_columns import words
from cartwheel.session import broadcast_if_small

#: Words in a run that counts as shared; a shorter benchmark item is one run.
WINDOW = 13
#: Words in a fingerprinted k-gram; shorter runs are fingerprinted whole.
GRAM = 5
#: Benchmark rows up to this number are sent to every task (about 50 MB); beyond it the joins shuffle.
BROADCAST_ROWS = 1_000_000


def run_hashes(size: int) -> str:
    """SQL for the hashes of all runs of ``size`` words; null if there are fewer words."""
    return _of_words(size, _sliding("h", size, "xxhash64(p, q)"))


def fingerprints(size: int) -> str:
    """SQL for the distinct fingerprints of all runs of ``size`` words: in each, the smallest hash of a k-gram."""
    gram = min(GRAM, size)
    least = _sliding("g", size - gram + 1, "least(p, q)")
    return _of_words(size, f"array_distinct({_named('g', _sliding('h', gram, 'xxhash64(p, q)'), least)})")


def _of_words(size: int, expression: str) -> str:
    """SQL that evaluates an expression of ``h``, the array of word hashes, if there are ``size`` words."""
    return f"CASE WHEN n_words >= {size} THEN {_named('h', 'transform(words, w -> xxhash64(w))', expression)} END"


def _named(name: str, value: str, expression: str) -> str:
    """SQL that computes ``value`` once and names it in ``expression``."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def _sliding(array: str, size: int, combine: str) -> str:
    """SQL that combines every ``size`` neighbours of an array, by doubling the number combined so far."""

    def widen(name: str, width: int) -> str:
        if width == size:
            return name
        step = min(width, size - width)
        wider = f"zip_with({name}, slice({name}, {step + 1}, size({name})), (p, q) -> {combine})"
        return _named(f"{name}{width + step}", wider, widen(f"{name}{width + step}", width + step))

    return f"slice({widen(array, 1)}, 1, size({array}) - {size - 1})"


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of every document lies in runs of words that a benchmark item has too.

    ``benchmark`` has ``item_id`` and ``text``.  Returns ``doc_id``, ``n_words``,
    ``n_hit`` (words inside a shared run), ``items`` (ids of the items found, as
    sorted strings) and ``contaminated`` (at least a twentieth of the words is
    hit).  Texts without words, null ones included, hit nothing; items without
    words or id are never found.  Rows without ``doc_id`` are left out, and rows
    that share one count as parts of one document, of the length of the longest.
    """
    tokens = lambda df, key: df.where(F.col(key).isNotNull()).select(key, words(F.col("text")).alias("words")).withColumn("n_words", F.size("words"))
    items = stored(tokens(benchmark, "item_id"), "benchmark-words").where("n_words > 0")
    length = F.least(F.col("n_words"), F.lit(WINDOW))
    sizes = sorted(row[0] for row in items.select(length).distinct().collect()) or [WINDOW]  # WINDOW numbers at most

    def of_items(expression) -> DataFrame:
        """One row per item and value of the expression for the item's own run length."""
        own = F.coalesce(*[F.when(length == size, F.expr(expression(size))) for size in sizes])
        return items.select("item_id", length.alias("size"), F.explode(own).alias("value"))

    def of_documents(expression) -> Column:
        """The values for every run length, each with the place of its run."""
        every = [F.coalesce(F.expr(expression(size)), F.expr("array()").cast("array<bigint>")) for size in sizes]
        return every[0] if len(every) == 1 else F.array(*every)

    # 1. Documents that share a fingerprint with an item.
    marks = stored(of_items(fingerprints).select("value").distinct(), "benchmark-fingerprints")
    marks = broadcast_if_small(marks.withColumn("shared", F.lit(True)), BROADCAST_ROWS)
    own = of_documents(fingerprints)
    own = own if len(sizes) == 1 else F.array_distinct(F.flatten(own))
    counted = (
        tokens(docs, "doc_id").select("doc_id", "n_words", F.explode_outer(own).alias("value"))
        .join(marks, "value", "left")
        .groupBy("doc_id").agg(F.max("n_words").cast("long").alias("n_words"), F.max("shared").alias("suspect"))
    )
    counted = stored(counted, "word-counts")

    # 2. Extend these hits: compare whole runs, and note where they lie.
    runs = of_items(run_hashes).groupBy("value", "size").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    runs = broadcast_if_small(stored(runs, "benchmark-runs"), BROADCAST_ROWS)
    suspects = broadcast_if_small(counted.where("suspect").select("doc_id"), BROADCAST_ROWS)
    placed = tokens(docs.join(suspects, "doc_id", "left_semi"), "doc_id")
    if len(sizes) == 1:
        placed = placed.select("doc_id", F.posexplode(of_documents(run_hashes)).alias("at", "value"))
    else:
        placed = placed.select("doc_id", F.explode(of_documents(run_hashes)).alias("own"))
        placed = placed.select("doc_id", F.posexplode("own").alias("at", "value"))
    hits = placed.join(runs, "value").groupBy("doc_id").agg(F.collect_set(F.struct("at", "size", "items")).alias("hits"))

    n_hit = F.coalesce(covered_words(F.col("hits")), F.lit(0).cast("long"))
    found = F.coalesce(F.array_sort(F.array_distinct(F.flatten("hits.items"))), F.expr("array()").cast("array<string>"))
    return counted.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), found.alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def covered_words(hits: Column) -> Column:
    """Number of words that runs (``at``, ``size``) cover together; overlaps count once."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))

    def extend(seen: Column, hit: Column) -> Column:
        end = hit["at"] + hit["size"]
        new = F.greatest(F.lit(0), end - F.greatest(seen["end"], hit["at"]))
        return F.struct(F.greatest(seen["end"], end).alias("end"), (seen["words"] + new).alias("words"))

    return F.aggregate(F.array_sort(hits), start, extend, lambda seen: seen["words"])
