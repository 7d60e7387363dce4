"""Draw the documents that resemble a target collection, by importance resampling.

The features of a text are its runs of one to three words, hashed into buckets by
CRC-32.  A bucket that the target uses more than the corpus does gains weight; the
weight of a document is the sum over its features.  Random numbers made from the
document ids turn weights into scores, whose highest ones are a sample without
replacement.

Checksums are computed for many features at once: the distinct features of a piece
of text are grouped by length into matrices of bytes, all checksums of a matrix
advance column by column, and the buckets are scattered back to the features.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.components import stored
from cartwheel.llm.positions import placed
from cartwheel.llm.text_batches import byte_set, text_chunks, word_spans

BUCKETS = 10_000
#: Words of the longest features.
WIDEST = 3
#: Shorter documents have a weight but are never drawn.
LEAST_WORDS = 20
#: Features that start at this many words are handled together, to bound the memory of long texts.
WORDS_AT_ONCE = 1 << 19
#: Features with more bytes get their checksum one by one: hardly two of them have the same length.
LONGEST_ROW = 256

_WORD = byte_set((48, 57), (97, 122), (128, 255))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _crc_table() -> np.ndarray:
    """What each byte contributes to a CRC-32: eight division steps by the reversed polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of every span of ``data``."""
    sizes = ends - starts
    order = np.argsort(sizes, kind="stable")
    result = np.empty(len(starts), np.uint32)
    edges = np.flatnonzero(np.diff(sizes[order], prepend=-1, append=-1))
    for low, high in zip(edges, edges[1:]):
        group = order[low:high]
        size = int(sizes[group[0]])
        if size > LONGEST_ROW:
            result[group] = [zlib.crc32(data[starts[i] : ends[i]]) for i in group]
            continue
        matrix = data[starts[group] + np.arange(size)[:, None]]  # a row for every position in the features
        crc = np.full(len(group), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            crc = _CRC[(crc ^ column) & 0xFF] ^ (crc >> 8)
        result[group] = ~crc
    return result


def feature_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and bucket of every feature in a run of texts, repeated ones included, in portions."""
    data = _LOWER[data]
    starts, ends, row = word_spans(data, offsets, _WORD)
    for first in range(0, len(row), WORDS_AT_ONCE):
        # The last words of a portion begin features that reach into the next one.
        part = slice(first, first + WORDS_AT_ONCE + WIDEST - 1)
        yield from _portion(data, starts[part], ends[part], row[part], min(WORDS_AT_ONCE, len(row) - first))


def _portion(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, row: np.ndarray, own: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The features that begin at the first ``own`` words."""
    # The words again, each followed by one space: every feature is a span of this.
    sizes = ends - starts + 1
    stops = np.cumsum(sizes)
    begins = stops - sizes
    joined = data[np.minimum(np.repeat(starts - begins, sizes) + np.arange(stops[-1]), len(data) - 1)]
    joined[stops - 1] = 32
    edges = np.append(begins, stops[-1]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(edges), pa.py_buffer(joined)])
    word = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    feature = word
    for width in range(WIDEST):
        count = min(own, len(row) - width)
        if count <= 0:
            return
        if width:  # a feature is told by the shorter one that it extends and its last word
            wider = feature[:len(row) - width] * len(row) + word[width:]
            feature = pa.array(wider).dictionary_encode().indices.to_numpy().astype(np.int64)
        first = np.zeros(int(feature.max()) + 1, np.int64)
        first[feature[::-1]] = np.arange(len(feature))[::-1]
        bucket = checksums(joined, begins[first], stops[first + width] - 1) % BUCKETS
        whole = row[:count] == row[width : width + count]
        yield row[:count][whole], bucket[feature[:count][whole]].astype(np.int64)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for _, data, offsets in text_chunks(batches, "text"):
            for _, bucket in feature_buckets(data, offsets):
                found += np.bincount(bucket, minlength=BUCKETS)
        yield pa.record_batch({"bucket": np.arange(BUCKETS), "features": found})

    counts = np.zeros(BUCKETS, np.int64)
    found = docs.select("text").mapInArrow(count, "bucket long, features long")
    for row in found.groupBy("bucket").agg(F.sum("features").alias("features")).collect():  # one row a bucket
        counts[row["bucket"]] = row["features"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier a bucket is in the target, with one feature added to each."""
    corpus_size, target_size = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratio = lambda s, t: (t + 1.0) * corpus_size / ((s + 1.0) * target_size)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, n_features, weight`` of every document, towards the texts of ``target``."""
    shared = docs.sparkSession.sparkContext.broadcast(gains(bucket_counts(docs), bucket_counts(target)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for rows, data, offsets in text_chunks(batches, "text"):
            features, weight = np.zeros((2, rows.num_rows), np.int64)
            for row, bucket in feature_buckets(data, offsets):
                features += np.bincount(row, minlength=rows.num_rows)
                weight += np.bincount(row, gain[bucket], rows.num_rows).astype(np.int64)
            yield pa.record_batch({"doc_id": rows.column("doc_id").cast(pa.int64()), "n_features": features, "weight": weight})

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """Weigh all documents and draw ``percent`` of those with at least :data:`LEAST_WORDS` words.

    Returns one row per document: ``doc_id, n_features, weight, score, rank``, where
    ``rank`` counts the drawn ones from 1 on and is null for the others.  Equal
    scores go to the smaller ``doc_id``.  Null and empty texts have no features and
    weight 0.  Rows without ``doc_id`` have no score and are never drawn.
    """
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8), 16, 10)
    uniform = (draw.cast("double") + 0.5) / F.lit(4294967296.0)
    # Stored, because dealing rows by ranges reads them twice.
    scored = stored(weighted(docs, target), "weights").withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    # A text of n words has n + (n - 1) + (n - 2) features if it has two words or more.
    able = F.col("score").isNotNull() & (F.col("n_features") >= sum(LEAST_WORDS - i for i in range(WIDEST)))
    ranked = placed(scored.withColumn("able", able), [F.desc("able"), F.desc("score"), F.asc("doc_id")])
    drawn = ranked.where("able").count() * percent // 100
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
