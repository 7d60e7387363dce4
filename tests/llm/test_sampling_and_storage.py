"""Importance resampling, whitening and sharding against plain versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import importance, shards, whitening
from cartwheel.llm.positions import placed

DRAW = np.random.default_rng(3)
WORDS = ["river", "Bank", "größe", "日本", "x1", "a", "the", "of", "light", "stone"]


def text(words: int) -> str:
    return " ".join(DRAW.choice(WORDS, words))


def features(content: str | None) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), content or ""))
    return [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


DOCUMENTS = [*enumerate([text(int(n)) for n in DRAW.integers(1, 80, 60)])] + [
    (100, None), (101, ""), (102, "..."), (103, "y" * 3000 + " z " + "y" * 3000), (104, text(19)), (105, text(20)), (106, "a,b;c\n" * 30), (106, "a,b;c\n" * 30), (None, text(40)),
]


def test_resampling_matches_a_loop_over_all_features(spark):
    target = [(1, text(30)), (2, None), (3, "stone stone light")]
    bucket = lambda content: [zlib.crc32(x.encode()) % 10_000 for x in features(content)]
    corpus_count, target_count = (np.bincount([b for _, t in rows for b in bucket(t)], minlength=10_000) for rows in (DOCUMENTS, target))
    sizes = corpus_count.sum() + 10_000, target_count.sum() + 10_000
    gain = [math.floor(1000 * math.log((t + 1) * sizes[0] / ((s + 1) * sizes[1]))) for s, t in zip(corpus_count, target_count)]
    expected = []
    for i, content in DOCUMENTS:
        weight = sum(gain[b] for b in bucket(content))
        noise = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected.append((i, len(features(content)), weight, None if i is None else weight + math.floor(-1000 * math.log(-math.log(noise)))))
    long = sorted((x for x in expected if x[3] is not None and x[1] >= 57), key=lambda x: (-x[3], x[0]))
    docs = spark.createDataFrame([(i, t, "own") for i, t in DOCUMENTS], "doc_id long, text string, rank string")
    rows = importance.resample(docs, spark.createDataFrame(target, "item_id long, text string"), percent=30).collect()
    order = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted((tuple(r)[:4] for r in rows), key=order) == sorted(expected, key=order)
    drawn = sorted((r["rank"], r["doc_id"]) for r in rows if r["rank"])
    assert drawn == [(k + 1, x[0]) for k, x in enumerate(long[: 30 * len(long) // 100])]


def test_features_of_long_texts_are_found_in_portions(monkeypatch):
    monkeypatch.setattr(importance, "WORDS_AT_ONCE", 7)
    texts = [text(50), "", "one two", text(8)]
    data = [t.encode() for t in texts]
    found = [[] for _ in texts]
    for row, bucket in importance.feature_buckets(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])):
        for i, b in zip(row, bucket):
            found[i].append(b)
    assert [sorted(x) for x in found] == [sorted(zlib.crc32(f.encode()) % 10_000 for f in features(t)) for t in texts]


def test_resampling_without_documents_or_target(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, text(30))], "doc_id long, text string")
    assert importance.resample(none, some).count() == 0
    assert [r["rank"] for r in importance.resample(some, none, percent=100).collect()] == [1]


@pytest.mark.parametrize("spread", [np.geomspace(1, 1e-4, 40), np.repeat([4.0, 2.0, 1.0], [3, 15, 22]), np.append(np.ones(39), 0)])
def test_components_match_a_full_decomposition(spread):
    turned, _ = np.linalg.qr(DRAW.standard_normal((40, 40)))
    matrix = (turned * spread) @ turned.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.largest_components(matrix, 20)
    assert np.allclose(values, np.sort(spread)[::-1][:20], rtol=1e-10)
    assert np.allclose(vectors @ vectors.T, np.eye(20), atol=1e-9)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-11)


def test_whitened_vectors_are_uncorrelated(spark):
    good = (DRAW.standard_normal((300, 6)) @ DRAW.standard_normal((6, 6))).round(3)
    good[:, 5] = 0.25  # a constant entry gives no component
    rows = [(i, v.tolist(), 1) for i, v in enumerate(good)] + [(7, good[7].tolist(), 1), (None, good[0].tolist(), 1)]
    odd = [(900, None, 1), (901, [None] * 6, 1), (902, [float("nan")] * 6, 1), (903, [1.0, float("inf")] + [0.0] * 4, 1), (904, [1.0], 1), (905, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened int")
    learnt = whitening.fit(table, components=32)
    found = whitening.whiten(table, learnt).collect()
    steps = [[int(np.floor(64 * c)) + 1_000_000 for c in v] for _, v, _ in rows]
    sums, n = [sum(x) for x in zip(*steps)], len(rows)
    assert learnt.rows == n == len(found)
    deviations = sorted(sum((n * x - s) ** 2 for x, s in zip(v, sums)) for v in steps)
    assert sorted(r["deviation"] for r in found) == deviations
    assert np.allclose(np.cov(np.array([r["whitened"] for r in found]).T, bias=True), np.eye(5), atol=1e-9)
    assert learnt.identity_error < 1e-9


def test_vectors_that_cannot_be_whitened(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert whitening.fit(table([])) is None
    assert whitening.fit(table([(1, None)])) is None
    assert whitening.fit(table([(1, [1.0, 2.0]), (2, [1.0, 2.0])])) is None
    large = table([(i, [x, 0.0]) for i, x in enumerate([3e38, -3e38, 1.0])])
    rows = whitening.whiten(large, whitening.fit(large)).collect()
    assert all(np.isfinite(r["whitened"]).all() for r in rows) and None in [r["deviation"] for r in rows]


def shard_sizes(slot_map, sizes) -> dict[int, int]:
    return {r["shard"]: r["bytes"] for r in slot_map.join(sizes, "slot").groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()}


def test_shards_stay_even_when_more_are_added(spark, tmp_path):
    rows = [(i, "é" * int(n)) for i, n in enumerate(DRAW.integers(0, 400, 3000))]
    sizes = shards.slot_sizes(spark.createDataFrame(rows, "doc_id long, text string")).cache()
    total = sum(len(t.encode()) + 1 for _, t in rows)
    first = shards.rebalanced(shards.even_map(spark, 8), sizes, 8)
    assert shards.publish(first, str(tmp_path / "map")) == 1
    first = shards.published(spark, str(tmp_path / "map"), 1)
    assert shards.publish(shards.rebalanced(first, sizes, 10), str(tmp_path / "map")) == 2
    second = shards.published(spark, str(tmp_path / "map"), 2)
    for slot_map, count in ((first, 8), (second, 10)):
        held = shard_sizes(slot_map, sizes)
        assert slot_map.count() == slot_map.select("slot").distinct().count() == shards.SLOTS
        assert sum(held.values()) == total and len(held) == count
        assert max(held.values()) - min(held.values()) < 0.01 * total / count
    moved = first.join(second.withColumnRenamed("shard", "later"), "slot").where("shard <> later").join(sizes, "slot")
    assert moved.agg(F.sum("bytes")).first()[0] < 0.23 * total  # two of ten shards are new


def test_written_shards_hold_every_record_once(spark, tmp_path):
    rows = [(i, t, "own") for i, t in DOCUMENTS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    for name, table in (("empty", docs.limit(0)), ("full", docs)):
        slot_map = shards.rebalanced(shards.even_map(spark, 3), shards.slot_sizes(table), 3)
        shards.write_shards(table, slot_map, str(tmp_path / name))
        written = shards.read_shards(spark, str(tmp_path / name))
        assert shards.shard_index(written).count() == written.count() == table.count()
    assert sorted(map(repr, written.select("doc_id", "text").collect())) == sorted(map(repr, docs.select("doc_id", "text").collect()))
    index = shards.shard_index(written).toPandas()
    assert sorted(index["text_crc32"]) == sorted(zlib.crc32((t or "").encode()) for _, t in DOCUMENTS)
    assert all(sorted(part["place"]) == list(range(len(part))) for _, part in index.groupby("shard"))


def test_shards_are_written_to_few_files(spark, tmp_path):
    """However small the pieces are that Spark is told to aim for."""
    docs = spark.createDataFrame([(i, text(20)) for i in range(2000)], "doc_id long, text string")
    slot_map = shards.rebalanced(shards.even_map(spark, 8), shards.slot_sizes(docs), 8)
    aim = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(aim)
    spark.conf.set(aim, "1k")
    try:
        shards.write_shards(docs, slot_map, str(tmp_path / "shards"))
    finally:
        spark.conf.set(aim, before)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(list(tmp_path.rglob("*.parquet"))) <= tasks + 8


def test_places_follow_the_order_across_tasks(spark):
    values = DRAW.integers(0, 50, 500).tolist()
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v long")
    found = placed(rows, [F.desc("v"), F.col("i")]).collect()
    order = sorted(range(500), key=lambda i: (-values[i], i))
    assert {r["place"]: r["i"] for r in found} == dict(enumerate(order))
    assert placed(rows.limit(0), [F.col("i")]).count() == 0
