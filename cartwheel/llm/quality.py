"""Quality scores learnt from pairwise preferences (a Bradley-Terry model).

Every document has a hidden score; a good document is preferred to a poor one
with a probability that is the logistic function of the difference of their
scores.  The score is a sum over binned statistics of the text, fitted by
minimising the logistic loss on differences of feature vectors.  A quantile of
the training scores, the share of poor documents, is the threshold.  Bins, weights
and threshold come from all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.model_samples import held_out, in_parts
from cartwheel.llm.text_batches import byte_codes, byte_set, span_hashes, span_sums, text_chunks, word_spans

#: Labelled documents that one task fits weights to.
PART_DOCUMENTS = 20_000
#: Preferences per part: all if there are no more, else so many that each document occurs in one.
PAIRS = 60_000
BINS = 16
#: Quantiles are exact up to about this many documents, and off by one in as many ranks beyond.
RANKS = 100_000
#: A document is predicted to be good from this score on; the threshold quantile is mapped to it.
GOOD_FROM = 0.3

_NOT_SPACE = ~byte_set((32, 32), (9, 13))
_SHARES = (
    byte_set((65, 90)),  # capitals
    byte_set((48, 57)),  # digits
    byte_set((33, 33), (35, 38), (42, 43), (60, 64), (91, 96), (123, 123), (125, 126)),  # symbols
    byte_set((124, 124)),  # column bars
    byte_set((46, 46)),  # full stops
    byte_set((44, 44), (58, 59)),  # commas, colons
    byte_set((10, 10)),  # line ends
    byte_set((128, 255)),  # letters beyond ASCII
)
STATISTICS = len(_SHARES) + 9


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text; an empty text has zeros."""
    texts = len(offsets) - 1
    size = np.diff(offsets)
    per = lambda counts, whole: counts / np.maximum(whole, 1)
    columns = []
    for table in _SHARES:
        running = np.concatenate(([0], np.cumsum(table[data])))
        columns.append(per(running[offsets[1:]] - running[offsets[:-1]], size))
    starts, ends, row = word_spans(data, offsets, _NOT_SPACE)
    hashes = span_hashes(*span_sums(data, byte_codes()), starts, ends)
    words = np.bincount(row, minlength=texts)
    repeated = np.zeros(len(row), bool)
    for back in (1, 2, 3, 4):
        same = np.zeros(len(row), bool)
        same[back:] = (hashes[back:] == hashes[:-back]) & (row[back:] == row[:-back])
        repeated |= same
        columns.append(per(np.bincount(row[same], minlength=texts), words))
    columns.append(per(np.bincount(row[repeated], minlength=texts), words))
    length = (ends - starts).astype(float)
    columns.append(per(np.bincount(row, length, texts), words))
    columns.append(per(np.bincount(row[length <= 3], minlength=texts), words))
    columns.append(per(np.bincount(row[length >= 12], minlength=texts), words))
    columns.append(np.log1p(words))
    return np.stack(columns, 1)


@dataclass(frozen=True)
class QualityModel:
    """Bin edges per statistic, a weight per bin, and the threshold on their sum."""

    edges: np.ndarray
    weights: np.ndarray
    threshold: float

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        """The Bradley-Terry score: the sum of the weights of the bins that the text falls into."""
        return sum(self.weights[i][np.searchsorted(self.edges[i], x, "right")] for i, x in enumerate(statistics.T))

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1; a text at the threshold gets :data:`GOOD_FROM`."""
        shift = np.log(GOOD_FROM / (1 - GOOD_FROM))
        return 1 / (1 + np.exp(-np.clip(self.raw(statistics) - self.threshold + shift, -30, 30)))


def fit_weights(statistics: np.ndarray, good: np.ndarray, edges: np.ndarray, steps: int = 400, seed: int = 1) -> np.ndarray | None:
    """Weights per bin, fitted to preferences of good over poor documents; each document is in at least one.

    Without documents of both kinds there is no preference to learn, and no result.
    """
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return None
    cells = np.stack([np.searchsorted(edges[i], x, "right") + i * BINS for i, x in enumerate(statistics.T)], 1)
    if len(better) * len(worse) <= PAIRS:  # every preference there is
        a, b = cells[np.repeat(better, len(worse))], cells[np.tile(worse, len(better))]
    else:
        draw, pairs = np.random.default_rng(seed), max(PAIRS, len(better), len(worse))
        a, b = (cells[draw.permutation(np.resize(side, pairs))] for side in (better, worse))
    flat, squares = np.zeros(STATISTICS * BINS), np.full(STATISTICS * BINS, 1e-8)
    for _ in range(steps):
        wrong = 1 / (1 + np.exp(flat[a].sum(1) - flat[b].sum(1))) / len(a)
        pull = np.repeat(wrong, STATISTICS)
        slope = np.bincount(b.ravel(), pull, flat.size) - np.bincount(a.ravel(), pull, flat.size) + 1e-4 * flat
        squares += slope * slope
        flat -= 0.3 * slope / np.sqrt(squares)
    return flat


def measured(docs: DataFrame) -> DataFrame:
    """The statistics of every text: ``doc_id, statistics``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, "text"):
            found = text_statistics(data, offsets)
            yield pa.record_batch({
                "doc_id": rows.column("doc_id").cast(pa.int64()),
                "statistics": pa.array(list(found), pa.list_(pa.float64())),
            })

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id long, statistics array<double>")


def train(docs: DataFrame, labels: DataFrame, part_documents: int = PART_DOCUMENTS) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1), held-out documents excepted.

    Every other labelled document is used: the weights are the mean of those fitted to
    parts of about ``part_documents``.  Labels without a value or a document are ignored.
    If all documents are of one kind, each has the same score and counts as good.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull()).select("doc_id", "quality")
    # Statistics are far smaller than texts, so they are what the join moves.
    rows = measured(docs.where(~held_out(F.col("doc_id")))).join(known, "doc_id").persist()
    try:
        return _fitted(rows, part_documents)
    finally:
        rows.unpersist()


def _fitted(rows: DataFrame, part_documents: int) -> QualityModel:
    """The model of all ``rows`` (``doc_id, statistics, quality``)."""
    inner = [i / BINS for i in range(1, BINS)]
    quantiles = [F.percentile_approx(F.col("statistics")[i], inner, RANKS).alias(f"edges_{i}") for i in range(STATISTICS)]
    total, poor, *edges = rows.agg(F.count(F.lit(1)), F.count_if(F.col("quality") <= 0), *quantiles).first()
    model = QualityModel(np.zeros((STATISTICS, BINS - 1)), np.zeros((STATISTICS, BINS)), 0.0)
    if not 0 < poor < total:
        return model
    edges = np.array(edges)

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("doc_id", kind="stable")
        weights = fit_weights(np.stack(part["statistics"]), part["quality"].to_numpy() > 0, edges)
        found = np.zeros(0) if weights is None else weights
        return pd.DataFrame({"cell": np.arange(len(found)), "weight": found})

    fits = in_parts(rows, total, part_documents).groupBy("part").applyInPandas(fit, "cell long, weight double")
    weights = np.zeros(STATISTICS * BINS)
    for cell, weight in fits.groupBy("cell").agg(F.avg("weight")).collect():
        weights[cell] = weight
    model = replace(model, edges=edges, weights=weights.reshape(STATISTICS, BINS))

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch({"raw": model.raw(np.stack(batch.column("statistics").to_numpy(zero_copy_only=False)))})

    # The scores on both sides of the place that parts as many documents as are poor.
    around = [(poor - 0.5) / total, (poor + 0.5) / total]
    below, above = rows.select("statistics").mapInArrow(raw, "raw double").agg(F.percentile_approx("raw", around, RANKS)).first()[0]
    return replace(model, threshold=(below + above) / 2)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every document: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from :data:`GOOD_FROM` on).

    Only the text counts.  Null and empty texts are scored like any other, as
    texts whose statistics are all zero.  Repeated rows each get their score.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, "text"):
            score = model.score(text_statistics(data, offsets))
            yield pa.record_batch({
                "doc_id": rows.column("doc_id").cast(pa.int64()),
                "score": score,
                "predicted": (score >= GOOD_FROM).astype(np.int32),
            })

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id long, score double, predicted int")
