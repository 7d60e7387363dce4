"""Toxicity scores from confirmed toxic examples and unlabelled text.

Only toxic examples are confirmed; what is not confirmed may still be toxic, so
unlabelled text is not used as clean text.  The classifier minimises the
non-negative positive-unlabelled risk: the risk of calling unlabelled text clean,
less the part that its toxic share contributes, and never below zero.  All documents
that are not held out take part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.model_samples import held_out, in_parts
from cartwheel.llm.text_batches import byte_codes, byte_set, mix, span_hashes, span_sums, text_chunks, word_spans
from cartwheel.session import broadcast_if_small

#: Unlabelled documents, with their share of the toxic ones, that one task fits weights to.
PART_DOCUMENTS = 10_000
FEATURE_BITS = 20
#: Up to this number the ids of toxic documents are sent to every task (about 16 MB), so that no text is shuffled.
BROADCAST_ROWS = 1_000_000
#: Besides whole words, their beginnings of so many bytes are features.
PREFIXES = (5, 7)

_LETTERS = byte_set((65, 90), (97, 122), (128, 255))


def word_features(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature of every distinct feature of each text, ``wanted`` ones only if given."""
    starts, ends, row = word_spans(data, offsets, _LETTERS)
    sums = span_sums(data, byte_codes())
    shift = np.uint64(64 - FEATURE_BITS)
    keys = []
    for size in (0, *PREFIXES):
        long = ends - starts > size if size else slice(None)
        hashes = span_hashes(*sums, starts[long], starts[long] + size if size else ends)
        feature = (mix(hashes, size) >> shift).astype(np.int64)
        key = row[long] << FEATURE_BITS | feature
        keys.append(key if wanted is None else key[wanted[feature]])
    found = np.unique(np.concatenate(keys))
    return found >> FEATURE_BITS, found & ((1 << FEATURE_BITS) - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """The weight of every feature, most of them zero, and the intercept."""

    weights: np.ndarray
    bias: float

    def score(self, row: np.ndarray, feature: np.ndarray, texts: int) -> np.ndarray:
        """The probability of being toxic, for each of ``texts`` texts."""
        total = np.bincount(row, self.weights[feature], texts) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_weights(toxic: list[np.ndarray], unlabelled: list[np.ndarray], used: np.ndarray, prior: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights of the ``used`` features and the intercept that minimise the non-negative positive-unlabelled risk.

    ``toxic`` and ``unlabelled`` hold the used features of each text, ``prior`` is the
    toxic share.
    """
    size = len(used)
    weights, bias = np.zeros(size), float(np.log(prior / (1 - prior)))
    flat = lambda texts: (np.repeat(np.arange(len(texts)), [len(x) for x in texts]), np.searchsorted(used, np.concatenate(texts)))
    p_row, p_feature = flat(toxic)
    u_row, u_feature = flat(unlabelled)
    squares = np.full(size, 1e-8)
    probability = lambda row, feature, texts: 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[feature], texts) + bias, -30, 30)))
    for _ in range(steps):
        p, u = probability(p_row, p_feature, len(toxic)), probability(u_row, u_feature, len(unlabelled))
        clean_risk = -np.log1p(-u * (1 - 1e-9)).mean() + prior * np.log1p(-p * (1 - 1e-9)).mean()
        # Slopes of the logistic losses: p - 1 for "toxic", p for "clean".
        p_slope, u_slope = prior * (p - 1) / len(toxic), np.zeros(len(unlabelled))
        if clean_risk >= 0:
            p_slope, u_slope = p_slope - prior * p / len(toxic), u / len(unlabelled)
        else:  # the estimate has become negative: undo the overfitting before going on
            p_slope, u_slope = prior * p / len(toxic), -u / len(unlabelled)
        slope = np.bincount(p_feature, p_slope[p_row], size) + np.bincount(u_feature, u_slope[u_row], size) + 1e-4 * weights
        squares += slope * slope
        weights -= 0.3 * slope / np.sqrt(squares)
        bias -= 0.3 * (p_slope.sum() + u_slope.sum())
    return weights, float(bias)


def counted(docs: DataFrame, wanted: np.ndarray | None = None) -> np.ndarray:
    """In how many texts each feature occurs, ``wanted`` ones only if given."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FEATURE_BITS, np.int64)
        for _, data, offsets in text_chunks(batches, "text"):
            total += np.bincount(word_features(data, offsets, wanted)[1], minlength=len(total))
        there = np.flatnonzero(total)
        yield pa.record_batch({"feature": there, "texts": total[there]})

    sums = docs.select("text").mapInArrow(count, "feature long, texts long").groupBy("feature").agg(F.sum("texts").alias("texts"))
    found, result = sums.toPandas(), np.zeros(1 << FEATURE_BITS, np.int64)
    result[found["feature"].to_numpy(np.int64)] = found["texts"].to_numpy(np.int64)
    return result


def train(docs: DataFrame, labels: DataFrame, part_documents: int = PART_DOCUMENTS) -> ToxicityModel:
    """Learn from the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks toxic.

    Held-out documents are never used.  Of the other labels only the toxic share
    is taken, as the class prior; the unlabelled text is all text of ``docs``.  A feature
    takes part if at least three toxic texts have it and it is twice as common among
    them as in unlabelled text.  The weights are the mean of those fitted to parts of
    about ``part_documents``.  Without toxic examples every text scores the prior.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    prior = min(max(known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0, 1e-3), 0.5)
    texts = docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text")
    toxic = texts.join(broadcast_if_small(known.where("toxic = 1").select("doc_id"), BROADCAST_ROWS), "doc_id")
    n_toxic, n_texts = toxic.count(), texts.count()
    weights, bias = np.zeros(1 << FEATURE_BITS, np.float32), float(np.log(prior / (1 - prior)))
    if not n_toxic:
        return ToxicityModel(weights, bias)
    among_toxic = counted(toxic)
    among_all = counted(texts, among_toxic >= 3)
    wanted = (among_toxic >= 3) & (among_toxic / n_toxic >= 2 * (among_all + 1) / n_texts)
    used = np.flatnonzero(wanted)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, "text"):
            row, feature = word_features(data, offsets, wanted)
            ends = np.searchsorted(row, np.arange(rows.num_rows + 1))
            yield pa.record_batch({
                "doc_id": rows.column("doc_id").cast(pa.int64()),
                "toxic": rows.column("toxic").cast(pa.int32()),
                "features": pa.LargeListArray.from_arrays(ends, feature.astype(np.int32)).cast(pa.list_(pa.int32())),
            })

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("doc_id", kind="stable")
        features = lambda flag: list(part["features"][part["toxic"] == flag])
        if not features(1):
            return pd.DataFrame({"feature": np.zeros(0, np.int64), "weight": np.zeros(0)})
        found, bias = fit_weights(features(1), features(0), used, prior)
        return pd.DataFrame({"feature": np.append(used, -1), "weight": np.append(found, bias)})

    both = toxic.withColumn("toxic", F.lit(1)).unionByName(texts.withColumn("toxic", F.lit(0)))
    rows = both.mapInArrow(measure, "doc_id long, toxic int, features array<int>")
    fits = in_parts(rows, n_texts, part_documents).groupBy("part").applyInPandas(fit, "feature long, weight double")
    means = fits.groupBy("feature").agg(F.avg("weight").alias("weight")).toPandas()
    feature, weight = means["feature"].to_numpy(np.int64), means["weight"].to_numpy()
    weights[feature[feature >= 0]] = weight[feature >= 0]
    return ToxicityModel(weights, float(weight[feature < 0][0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every document: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Only the text counts.  Null and empty texts have no features and score the
    model's base rate.  Repeated rows each get their score.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = model.weights != 0
        for rows, data, offsets in text_chunks(batches, "text"):
            score = model.score(*word_features(data, offsets, wanted), rows.num_rows)
            yield pa.record_batch({
                "doc_id": rows.column("doc_id").cast(pa.int64()),
                "score": score,
                "predicted": (score >= 0.5).astype(np.int32),
            })

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id long, score double, predicted int")
