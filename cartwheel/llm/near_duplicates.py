"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; the sketch of a document is its ``k``
smallest hashes.  Runs of three neighbouring sketch values are the keys of
inverted lists: documents of similarity 0.8 share such a run unless chance
breaks every run of the sketch (less than one pair in 10**10), while unrelated
documents hardly ever do, even if they share frequent shingles.  Similar documents
have sets of similar size, so there are lists for each size; short copies do not meet
the long documents that quote them.  In every list each document is compared with the
list's first one through their sketches, which gives groups that hold all similar
pairs; the full shingle sets are then compared inside the groups.

The first document of a list may be unlike the others, as where many pages share one
passage.  Documents that such a list may have kept apart get new lists, one for each of
the rarer values of their sketches.  This is repeated until so few are left that one task
can compare them all, or until it does not help: pages put together from the same few
passages lose only a few documents each time.  They are then compared in pairs of blocks.

Documents with the same set of shingles are one document until the very end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.components import connected_components, settled, stored
from cartwheel.llm.text_batches import byte_codes, byte_set, mix, span_hashes, span_sums, text_chunks, word_spans

SKETCH_SIZE = 64
RUN = 3
#: Sketches below this estimated similarity do not join a group.  It is far below
#: the similarity that counts, as the first document of a list need not be a copy itself.
GROUP_FROM = 0.35
#: From this estimate on, whatever is similar to the one document is also in the group of the
#: other: similarities to a third document differ by at most 0.2, and the rest is room for error.
SETTLED_FROM = 0.75
#: Documents that one task compares; larger groups are cut into blocks.
BLOCK_DOCUMENTS = 3000

_NOT_SPACE = ~byte_set((32, 32), (9, 13))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text as (offsets, hashes), sorted within a text.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  A text of
    fewer than ``width`` words has its whole word sequence as one shingle.
    """
    texts = len(offsets) - 1
    starts, ends, row = word_spans(data, offsets, _NOT_SPACE)
    words = span_hashes(*span_sums(data, byte_codes()), starts, ends)
    count = np.bincount(row, minlength=texts)
    first = np.cumsum(count) - count
    # Positions where a shingle starts: all but the last width - 1 words, at least the first word.
    place = np.arange(len(row)) - first[row]
    begins = np.flatnonzero(place <= np.maximum(count[row] - width, 0))
    shingles, row_of = np.zeros(len(begins), np.uint64), row[begins]
    for i in range(width):
        there = place[begins] + i < count[row_of]
        word = words[np.minimum(begins + i, len(words) - 1)] if len(words) else words
        shingles = np.where(there, mix(shingles ^ word, i), shingles)
    order = np.lexsort((shingles, row_of))
    shingles, row_of = shingles[order], row_of[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (row_of[1:] != row_of[:-1])
    return np.searchsorted(row_of[new], np.arange(texts + 1)), shingles[new]


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per document the size of its shingle set, two digests of the set, and its sketch."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, "text"):
            ends, shingles = shingle_sets(data, offsets, width)
            sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles, seed)))) for seed in (1, 2)]
            size = np.diff(ends)
            kept = np.arange(len(shingles)) - np.repeat(ends[:-1], size) < SKETCH_SIZE
            yield pa.record_batch({
                "doc_id": rows.column("doc_id").cast(pa.int64()),
                "n_shingles": size.astype(np.int64),
                "digest": (sums[0][ends[1:]] - sums[0][ends[:-1]]).view(np.int64),
                "digest2": (sums[1][ends[1:]] - sums[1][ends[:-1]]).view(np.int64),
                "sketch": pa.ListArray.from_arrays(
                    np.concatenate(([0], np.cumsum(np.minimum(size, SKETCH_SIZE)))).astype(np.int32), shingles[kept].view(np.int64)
                ),
            })

    return docs.select("doc_id", "text").mapInArrow(
        apply, "doc_id long, n_shingles long, digest long, digest2 long, sketch array<long>"
    )


def link_members(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The component of each document, named by its smallest id, from exact comparisons of all sets.

    Inverted lists count the overlaps of one document with all earlier ones at
    once, so no pair without a common shingle costs anything.
    """
    order = np.argsort(ids, kind="stable")
    ids, sets = ids[order], [sets[i] for i in order]
    size = np.array([len(x) for x in sets], np.int64)
    owner, shingles = np.repeat(np.arange(len(sets)), size), np.concatenate([*sets, np.zeros(0, np.uint64)])
    by_value = np.argsort(shingles, kind="stable")
    _, number = np.unique(shingles, return_inverse=True)
    first = np.concatenate(([0], np.cumsum(np.bincount(number))))
    holders, ends = owner[by_value], np.concatenate(([0], np.cumsum(size)))
    root = np.arange(len(sets))
    for i in range(len(sets)):
        own = number[ends[i] : ends[i + 1]]
        low, length = first[own], first[own + 1] - first[own]
        spots = np.repeat(low - np.cumsum(length) + length, length) + np.arange(length.sum())
        common = np.bincount(holders[spots], minlength=len(sets))
        linked = np.flatnonzero((100 * common >= percent * (size + size[i] - common)) & (common > 0))
        roots = np.unique(root[linked])
        if len(roots) > 1:
            root[np.isin(root, roots)] = roots[0]
    result = np.empty(len(ids), np.int64)
    result[order] = ids[root]
    return result


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per ``doc_id`` with ``n_shingles`` (size of its set),
    ``component_id`` (smallest id that links lead to, its own included) and
    ``kept`` (whether that is its own id).  Texts without words, null ones
    included, have an empty set and are linked with nothing.  Rows without
    ``doc_id`` are left out; of several rows with one ``doc_id`` the fullest counts.
    """
    return settled(docs.sparkSession, "near-duplicates", lambda: grouped(docs, width, percent))


def grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """What :func:`near_duplicates` returns, from tables that are not needed afterwards."""
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sets = stored(sketches(docs, width), "sketches")
    alike = ["n_shingles", "digest", "digest2"]
    filled = sets.where("n_shingles > 0")
    first = filled.groupBy(*alike).agg(F.min("doc_id").alias("same"), F.count(F.lit(1)).alias("copies"))
    repeated = first.where("copies > 1").drop("copies")
    # Only the first document of each class of equal sets goes on.
    distinct = filled.join(repeated, alike, "left").where("same is null or same = doc_id")
    # Smaller sets are similar only to equal ones.
    distinct = distinct.where(F.col("n_shingles") * 100 >= (F.col("n_shingles") + 1) * percent)
    distinct = stored(distinct.select("doc_id", "n_shingles", "sketch"), "distinct-sketches")

    before, close, keyed = None, [], distinct.select("doc_id", "n_shingles", run_keys(F.col("sketch"), F.col("n_shingles")).alias("keys"))
    while True:
        judged = stored(compare_sketches(first_pairs(keyed, percent), distinct), "judged-pairs")
        close.append(judged.where(F.col("likeness") >= GROUP_FROM).select("a", "b"))
        unlike = judged.where(F.col("likeness") < GROUP_FROM).select("a").distinct()
        apart = judged.where(F.col("likeness") < SETTLED_FROM).join(unlike, "a", "left_semi")
        apart = stored(apart.select(F.col("b").alias("doc_id")).distinct(), "apart")
        left = apart.count()
        if left <= BLOCK_DOCUMENTS or before and left > before / 2:
            break
        before = left
        keyed = rare_values(distinct.join(apart, "doc_id", "left_semi"), percent)
    groups = stored(connected_components(reduce(DataFrame.union, close)), "groups")
    together = apart.select(F.col("doc_id").alias("node"), F.lit(-1).cast("long").alias("component"))

    links = compare_groups(docs, groups, width, percent).union(compare_groups(docs, together, width, percent))
    links = stored(links, "near-links")
    found = connected_components(links)
    own = sets.groupBy("doc_id").agg(F.max(F.struct(*alike)).alias("set")).select("doc_id", "set.*")
    labelled = own.join(repeated, alike, "left").withColumn("node", F.coalesce("same", "doc_id"))
    component = F.coalesce("component", "node")
    return labelled.join(found, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def run_keys(sketch: Column, n_shingles: Column) -> Column:
    """Hashes of all runs of :data:`RUN` neighbouring sketch values."""
    run = lambda values: lambda i: F.xxhash64(F.slice(values, i, RUN))
    # A sketch that holds the whole set is closed to a circle: then some run survives any allowed change.
    closed = F.concat(sketch, F.slice(sketch, 1, RUN - 1))
    around = F.transform(F.sequence(F.lit(1), F.size(sketch)), run(closed))
    along = F.transform(F.sequence(F.lit(1), F.size(sketch) - (RUN - 1)), run(sketch))
    return F.array_distinct(F.when(n_shingles <= SKETCH_SIZE, around).otherwise(along))


def rare_values(sets: DataFrame, percent: int) -> DataFrame:
    """Sketch values by which similar documents among ``sets`` meet: ``doc_id, n_shingles, keys``.

    The sketches of two sets of similarity 0.8 have at least half of their values
    in common (51 of 64 on average, fewer than 32 in less than one pair in a
    million), small sets held whole 0.8 of them.  With all values in one order,
    the rarest first, they then share one among those that come before the rest
    of that number.  Values of a single document take up places but are no keys.
    """
    single = sets.select("doc_id", "n_shingles", F.explode("sketch").alias("value"))
    common = single.groupBy("value").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    ranked = F.array_sort(F.collect_list(F.struct("holders", "value"))).alias("ranked")
    found = single.join(common, "value").groupBy("doc_id", "n_shingles").agg(ranked)
    needed = F.least(F.ceil(F.col("n_shingles") * percent / 100), F.lit(SKETCH_SIZE * percent // 160))
    places = F.greatest(F.size("ranked") - needed + 1, F.lit(0)).cast("int")
    return found.select("doc_id", "n_shingles", F.slice("ranked", F.lit(1), places).getField("value").alias("keys"))


def first_pairs(keyed: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``(a, b)`` of the first document of a list and each other one in it."""
    # Sizes between two powers of 2 are one class; those just below a power also belong to the next.
    classes = F.array_distinct(F.array(*(F.floor(F.log2(F.col("n_shingles") * x)) for x in (1.0, 100 / percent + 1e-9))))
    postings = keyed.select("doc_id", F.explode(classes).alias("class"), "keys")
    postings = postings.select("doc_id", F.explode(F.transform("keys", lambda key: F.xxhash64(key, "class"))).alias("key"))
    lists = postings.groupBy("key").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("length")).where("length > 1")
    pairs = postings.join(lists, "key").where("doc_id <> a").select("a", F.col("doc_id").alias("b")).distinct()
    return stored(pairs, "sketch-pairs")


def compare_sketches(pairs: DataFrame, distinct: DataFrame) -> DataFrame:
    """``pairs`` with their ``likeness``: the share of the union's sketch that both sketches hold."""
    side = lambda name: distinct.select(F.col("doc_id").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    pairs = pairs.join(side("a"), "a").join(side("b"), "b")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH_SIZE)
    common = F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union)
    return pairs.select("a", "b", (F.size(common) / F.size(union)).alias("likeness"))


def compare_groups(docs: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Exact links ``(a, b)`` within groups (``node``, ``component``), enough to connect all that are similar.

    A group of more than :data:`BLOCK_DOCUMENTS` is cut into blocks that share
    the group's first document.  Members that a block does not connect to it are
    then put into blocks of their own, and each of these is compared with each
    block of the group in a task that holds just the two.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS).alias("blocks"))
    members = groups.join(sizes, "component")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    placed = members.select(
        "component", "blocks", F.col("node").alias("doc_id"),
        F.explode(F.when(F.col("node") == F.col("component"), everywhere).otherwise(F.array(block))).alias("block"),
    )

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sets, ids = [], []
        table = pa.RecordBatch.from_pandas(rows[["doc_id", "text"]], preserve_index=False)
        for part, data, offsets in text_chunks([table], "text"):
            ends, shingles = shingle_sets(data, offsets, width)
            sets += np.split(shingles, ends[1:-1])
            ids.append(part.column("doc_id").to_numpy())
        ids = np.concatenate(ids)
        return pd.DataFrame({"group": key[0], "a": link_members(ids, sets, percent), "b": ids})

    def compare(rows: DataFrame) -> DataFrame:
        texts = docs.join(rows, "doc_id").select("component", "block", "doc_id", "text")
        return texts.groupBy("component", "block").applyInPandas(link, "group long, a long, b long")

    links = compare(placed)
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return links.select("a", "b")
    links = stored(links, "block-links")
    home = large.where("doc_id <> component")
    unlinked = links.where("a <> group").select(F.col("b").alias("doc_id")).distinct()
    unlinked = stored(home.join(unlinked, "doc_id"), "unlinked")
    queries = unlinked.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS).alias("queries"))
    numbers = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    rows = home.join(queries, "component").withColumn("query", numbers("queries"))
    asked = unlinked.join(queries, "component").withColumn("query", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("queries")))
    both = rows.unionByName(asked.withColumn("block", numbers("blocks")))
    tasks = both.select("component", "doc_id", (F.col("query") * F.col("blocks") + F.col("block")).alias("block")).distinct()
    return links.select("a", "b").union(compare(tasks).select("a", "b"))
