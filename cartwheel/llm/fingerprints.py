"""Document fingerprints as invertible Bloom lookup tables of paragraph digests.

Every paragraph is added to three cells of a small table.  Subtracting the
tables of two versions of a text leaves the paragraphs that only one of them has;
cells that hold a single one give it away, and taking it out of its other cells
frees the next.  If the table is too small for the difference, both versions are
tabulated again in one four times as large.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text_batches import CHUNK_BYTES, byte_codes, byte_set, mix, span_hashes, span_sums, text_chunks, word_spans

#: Cells of a published fingerprint, a multiple of three.
CELLS = 12
#: A paragraph ends with its line, or earlier after one word in so many, chosen by
#: its hash: then an edit inside a long line changes only the paragraph around it.
WORDS_PER_PARAGRAPH = 6

_NOT_SPACE = ~byte_set((32, 32), (9, 13))


def paragraph_digests(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and digest of every paragraph, spaces included; repeats within a text get digests of their own."""
    starts, ends, row = word_spans(data, offsets, _NOT_SPACE)
    if not len(data):
        return row, np.zeros(0, np.uint64)
    sums = span_sums(data, byte_codes(lower=False))
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    cut[np.flatnonzero(data == 10) + 1] = True
    cut[ends[span_hashes(*sums, starts, ends) % np.uint64(WORDS_PER_PARAGRAPH) == 0]] = True
    edges = np.flatnonzero(cut)
    digests = span_hashes(*sums, edges[:-1], edges[1:])
    row = np.searchsorted(offsets, edges[:-1], "right") - 1
    order = np.lexsort((digests, row))
    digests, row = digests[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (digests[1:] != digests[:-1]) | (row[1:] != row[:-1])
    place = np.arange(len(row))
    repeat = place - np.maximum.accumulate(np.where(new, place, 0))
    return row, mix(digests + repeat.astype(np.uint64), 3)


def tabulate(row: np.ndarray, digests: np.ndarray, texts: int, cells: int) -> np.ndarray:
    """One table per text: ``cells`` rows of (count, sum of digests, sum of their checks), modulo 2**64."""
    tables = np.zeros((3, texts * cells), np.uint64)
    for place in _places(row, digests, cells):
        np.add.at(tables[0], place, np.uint64(1))
        np.add.at(tables[1], place, digests)
        np.add.at(tables[2], place, mix(digests, 9))
    return tables


def _places(row: np.ndarray, digests: np.ndarray, cells: int) -> list[np.ndarray]:
    third = cells // 3
    return [row * cells + i * third + (mix(digests, 20 + i) % np.uint64(third)).astype(np.int64) for i in range(3)]


def peel(tables: np.ndarray, texts: int, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Recover what subtracted tables hold.

    Returns text number, digest and side (1: first version only, -1: second
    only) of each digest recovered, and for every text whether that is all.
    """
    tables = tables.copy()
    rows, found, sides = [], [], []
    minus = np.uint64(0xFFFFFFFFFFFFFFFF)
    while True:
        side = np.where(tables[0] == 1, 1, np.where(tables[0] == minus, -1, 0))
        single = np.flatnonzero(side)
        sign = side[single].astype(np.uint64)
        digests = tables[1][single] * sign
        pure = tables[2][single] * sign == mix(digests, 9)
        single, digests = single[pure], digests[pure]
        if not len(single):
            break
        row = single // cells
        _, first = np.unique(np.stack((row.astype(np.uint64), digests)), axis=1, return_index=True)
        row, digests, one = row[first], digests[first], side[single[first]]
        for place in _places(row, digests, cells):
            np.subtract.at(tables[0], place, one.astype(np.uint64))
            np.subtract.at(tables[1], place, digests * one.astype(np.uint64))
            np.subtract.at(tables[2], place, mix(digests, 9) * one.astype(np.uint64))
        rows.append(row), found.append(digests), sides.append(one)
    whole = ~tables.any(0).reshape(texts, cells).any(1)
    joined = lambda parts, kind: np.concatenate([*parts, np.zeros(0, kind)])
    return joined(rows, np.int64), joined(found, np.uint64), joined(sides, np.int64), whole


def differing(first: tuple, second: tuple, texts: int, cells: int = CELLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, digest and side of every paragraph that only one version of a text has.

    The versions are given as by :func:`paragraph_digests`.
    """
    found, pending = [], np.arange(texts)
    while len(pending):
        sides = []
        for row, digests in (first, second):
            at = np.searchsorted(pending, row)
            at[at == len(pending)] = 0
            here = pending[at] == row
            sides.append(tabulate(at[here], digests[here], len(pending), cells))
        row, digests, side, whole = peel(sides[0] - sides[1], len(pending), cells)
        done = whole[row]
        found.append((pending[row[done]], digests[done], side[done]))
        pending, cells = pending[~whole], cells * 4
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))


def likeness(first: tuple, second: tuple, texts: int) -> np.ndarray:
    """Shared paragraphs of two versions as a share of all their paragraphs; 1 if both are empty."""
    row, _, side = differing(first, second, texts)
    sizes = [np.bincount(x[0], minlength=texts) for x in (first, second)]
    common = sizes[0] - np.bincount(row[side > 0], minlength=texts)
    union = sizes[0] + sizes[1] - common
    return np.where(union > 0, common / np.maximum(union, 1), 1.0)


def written(tables: np.ndarray, texts: int) -> list[str]:
    """The tables as text: equal texts have equal fingerprints."""
    cells = tables.reshape(3, texts, CELLS).transpose(1, 0, 2)
    return [base64.b64encode(x.astype("<u8").tobytes()).decode() for x in cells]


def digests_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """:func:`paragraph_digests` of a list of texts."""
    (_, data, offsets), = text_chunks([pa.record_batch({"text": pa.array(texts, pa.large_string())})], "text", 1 << 62)
    return paragraph_digests(data, offsets)


def in_turn(docs: DataFrame) -> DataFrame:
    """Deal documents to partitions so that each one is followed by the next smaller ``doc_id``.

    Adds ``part`` and ``follower``.  Parts are ranges of ids that end at ids
    which exist; the first document of each part is also the follower that
    closes the part before it, and the very first one closes the last part.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts + 1)]
    ends = docs.agg(F.percentile_approx("doc_id", shares, 100 * parts), F.max("doc_id")).first()
    edges = np.unique(np.array([*(ends[0] or []), ends[1]] if ends[0] else [0], np.int64))

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, ids.to_numpy()).astype(np.int32))

    heads = F.broadcast(spark.createDataFrame([(int(x), True) for x in edges], "doc_id long, head boolean"))
    placed = docs.withColumn("part", part_of("doc_id")).join(heads, "doc_id", "left")
    own = F.struct("part", F.lit(False).alias("follower"))
    before = F.struct(F.pmod(F.col("part") + 1, F.lit(len(edges))).alias("part"), F.lit(True).alias("follower"))
    placed = placed.withColumn("at", F.explode(F.when(F.col("head"), F.array(own, before)).otherwise(F.array(own))))
    placed = placed.select("doc_id", "text", "at.part", "at.follower")
    return placed.repartition(len(edges), "part").sortWithinPartitions("part", "follower", F.desc("doc_id"), "text")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare them.

    In the edited version the last third of the characters is replaced by as
    many from the beginning of the next document, in descending order of
    ``doc_id``; the last document is followed by the first.  Returns ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited`` and
    ``near_next`` (likeness to the edited version and to the next document).
    Null texts count as empty, and two empty texts are alike.  Rows without
    ``doc_id`` have no place in the order and are left out; rows that repeat one
    follow each other.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            ids, parts, follower = (batch.column(x).to_pylist() for x in ("doc_id", "part", "follower"))
            rows = list(zip(ids, (x or "" for x in batch.column("text").to_pylist()), parts, follower))
            rows = rows if last is None else [last, *rows]
            last = rows[-1]
            begin = 0
            while begin < len(rows) - 1:
                end, size = begin, 0
                while end < len(rows) - 1 and (end == begin or size < CHUNK_BYTES):
                    size += len(rows[end][1])
                    end += 1
                yield _compare(rows[begin : end + 1])
                begin = end

    placed = in_turn(docs.select("doc_id", "text").where("doc_id is not null"))
    return placed.mapInArrow(
        apply,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def _compare(rows: list[tuple]) -> pa.RecordBatch:
    """Results for all rows but the last, each followed by its next document unless it only closes a part."""
    texts = [row[1] for row in rows]
    kept = np.array([not a[3] for a in rows[:-1]], bool)
    edited = [a[: len(a) - len(a) // 3] + b[: len(a) // 3] for a, b in zip(texts, texts[1:])]
    n = len(edited)
    row, digests = digests_of(texts)
    own, after = (row[row < n], digests[row < n]), (row[row > 0] - 1, digests[row > 0])
    new = digests_of(edited)
    result = {
        "doc_id": pa.array([a[0] for a in rows[:-1]], pa.int64()),
        "n_chars": pa.array([len(a) for a in texts[:-1]], pa.int64()),
        "edited_sha256": [hashlib.sha256(a.encode()).hexdigest() for a in edited],
        "fingerprint": written(tabulate(*own, n, CELLS), n),
        "edited_fingerprint": written(tabulate(*new, n, CELLS), n),
        "near_edited": likeness(own, new, n),
        "near_next": likeness(own, after, n),
    }
    return pa.record_batch({k: pa.array(v) for k, v in result.items()}).filter(pa.array(kept))
