"""Remove sentences and lines that occurred before, anywhere in the corpus.

A text is cut into units at line ends and after the full stops, exclamation and
question marks that a space follows.  Units are compared as their words,
lower-cased and without punctuation.  Digests are grouped over all documents; the
earliest occurrence stays, and the others are cut out by their original offsets.
Units without words (blank lines, rules) separate others and stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.components import stored
from cartwheel.llm.text_batches import byte_codes, byte_set, mix, span_hashes, span_sums, text_chunks, word_spans
from cartwheel.session import broadcast_if_small

#: Repeated digests up to this number are sent to every task (about 100 MB); beyond it the join shuffles.
BROADCAST_ROWS = 1_000_000

_LETTERS = byte_set((48, 57), (65, 90), (97, 122), (128, 255))
_STOPS = byte_set((33, 33), (46, 46), (63, 63))


def unit_digests(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and two digests of every unit that has words."""
    starts, ends, _ = word_spans(data, offsets, _LETTERS)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    cut[np.flatnonzero(data == 10) + 1] = True
    cut[np.flatnonzero(_STOPS[data[:-1]] & (data[1:] == 32)) + 2] = True
    edges = np.flatnonzero(cut)
    words = span_hashes(*span_sums(data, byte_codes()), starts, ends)
    first = np.searchsorted(starts, edges)
    number = np.diff(first)
    place = np.arange(len(starts)) - np.repeat(first[:-1], number)
    worded = number > 0
    digests = []
    for seed in (1, 2):
        running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(words ^ mix(place.astype(np.uint64), seed), seed))))
        digests.append((running[first[1:]] - running[first[:-1]])[worded])
    return edges[:-1][worded], edges[1:][worded], *digests


def units(docs: DataFrame) -> DataFrame:
    """``digest, digest2, doc_id, begin, end`` of every unit that counts; offsets are in UTF-8 bytes."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, "text"):
            begin, end, digest, digest2 = unit_digests(data, offsets)
            owner = np.searchsorted(offsets, begin, "right") - 1
            yield pa.record_batch({
                "digest": digest.view(np.int64), "digest2": digest2.view(np.int64),
                "doc_id": rows.column("doc_id").cast(pa.int64()).to_numpy()[owner],
                "begin": begin - offsets[owner], "end": end - offsets[owner],
            })

    return docs.select("doc_id", "text").mapInArrow(apply, "digest long, digest2 long, doc_id long, begin long, end long")


def remove_repeated_units(docs: DataFrame) -> DataFrame:
    """Keep the first occurrence of every unit, by ``doc_id`` and offset, and cut the others out.

    Returns ``doc_id``, ``text`` (what stays), ``n_removed`` (bytes) and
    ``removed``, the cut units as ``begin`` and ``end`` in the bytes of the
    original text.  Null texts are empty.  Rows without ``doc_id`` are left out;
    of rows that repeat one, all lose what any of them repeats.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    place = F.struct("doc_id", "begin")
    found = units(docs)
    first = found.groupBy("digest", "digest2").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"))
    first = broadcast_if_small(stored(first.where("copies > 1").drop("copies"), "repeated-units"), BROADCAST_ROWS)
    again = found.join(first, ["digest", "digest2"]).where(place != F.col("first"))
    spans = again.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("removed"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, "text"):
            removed = rows.column("removed")
            texts, sizes = [], []
            for spans, begin, end in zip(removed.to_pylist(), offsets, offsets[1:]):
                text, kept, at = data[begin:end].tobytes(), [], 0
                for span in spans or ():
                    kept.append(text[at : span["begin"]])
                    at = span["end"]
                left = b"".join([*kept, text[at:]])
                texts.append(left.decode(errors="replace"))
                sizes.append(len(text) - len(left))
            yield pa.record_batch({
                "doc_id": rows.column("doc_id").cast(pa.int64()), "text": pa.array(texts, pa.string()),
                "n_removed": pa.array(sizes, pa.int64()), "removed": removed,
            })

    kind = "doc_id long, text string, n_removed long, removed array<struct<begin: long, end: long>>"
    return docs.join(spans, "doc_id", "left").mapInArrow(cut, kind)
