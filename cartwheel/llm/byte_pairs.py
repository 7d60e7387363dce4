"""Byte-level BPE: texts to token ids by a table of ranked byte pieces, and back.

Spark splits the texts into words.  Each batch of texts is reduced to its
distinct words; folding the ranked merges over the bytes of a word happens once
per distinct word, and the ids are then dealt back to the texts.  Decoding is a
Spark expression that concatenates the pieces of the ids.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How texts are split before merging: contractions, letters, numbers, other signs, white space.
#: White space is spelled out as the Unicode property, which is what the public tokenizers mean by \s.
WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
    r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+"
)
#: Distinct words whose ids a task remembers, to bound its memory.
REMEMBERED_WORDS = 400_000
#: Words longer than this are merged with a heap, whose time does not grow with the square of the length.
SHORT_WORD = 48


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a piece in base64 and its rank, which is also its id, on every line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines) if piece}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: join the neighbours whose union has the lowest rank, the first such pair first."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > SHORT_WORD:
        return _merge_long(word, ranks)
    unranked = 1 << 60
    cuts = list(range(len(word) + 1))  # the parts lie between them
    pairs = [ranks.get(word[i : i + 2], unranked) for i in range(len(word) - 1)]
    while pairs and (best := min(pairs)) < unranked:
        i = pairs.index(best)
        del cuts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(word[cuts[i] : cuts[i + 2]], unranked)
        if i:
            pairs[i - 1] = ranks.get(word[cuts[i - 1] : cuts[i + 1]], unranked)
    return [ranks[word[i:j]] for i, j in zip(cuts, cuts[1:])]


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges for a long word, with the candidate pairs in a heap."""
    end = list(range(1, len(word) + 1))  # end of the part that starts here; 0: no part starts here
    before = list(range(-1, len(word) - 1))
    heap = []

    def offer(start: int) -> None:
        middle = end[start]
        if middle < len(word) and (rank := ranks.get(word[start : end[middle]])) is not None:
            heapq.heappush(heap, (rank, start, middle, end[middle]))

    for start in range(len(word)):
        offer(start)
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if end[start] != middle or end[middle] != stop:
            continue  # one of the two parts has been merged since
        end[start], end[middle] = stop, 0
        if stop < len(word):
            before[stop] = start
        offer(start)
        if start:
            offer(before[start])
    ids, start = [], 0
    while start < len(word):
        ids.append(ranks[word[start : end[start]]])
        start = end[start]
    return ids


def word_pattern(spark: SparkSession) -> str:
    """:data:`WORDS` with the letters and numbers that Python's Unicode tables have and the older ones of Java lack."""
    pattern = WORDS
    for kind in "LN":
        known = "".join(c for c in map(chr, range(0x110000)) if unicodedata.category(c)[0] == kind)
        missing = spark._jvm.java.util.regex.Pattern.compile(rf"\p{{{kind}}}+").matcher(known).replaceAll("")
        codes = np.array([ord(c) for c in missing], np.int64)
        ranges = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1) if len(codes) else []
        spelled = "".join(f"\\x{{{r[0]:X}}}-\\x{{{r[-1]:X}}}" for r in ranges)
        if spelled:  # only characters that Java takes for unassigned are held against the ranges
            pattern = pattern.replace(rf"\p{{{kind}}}", rf"\p{{{kind}}}[\p{{Cn}}&&[{spelled}]]")
    return pattern


def encode(docs: DataFrame, ranks: dict[bytes, int], keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode every whole text: ``doc_id``, the columns to ``keep`` (long ones) and ``ids`` (array of int).

    Null and empty texts have no ids.  Text that looks like a special token is
    ordinary text.  Repeated rows are each encoded.  ``ranks`` must rank all
    256 single bytes; its size, not the corpus, bounds what is sent to the tasks.
    """
    missing = [b for b in range(256) if bytes([b]) not in ranks]
    if missing:
        raise ValueError(f"the rank table lacks single bytes: {missing[:5]}")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, bytes] = {}
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows = batch.slice(first, 1000)
                lists = rows.column("words")
                cells = lists.flatten().cast(pa.binary()).dictionary_encode()
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                found = []
                for word in cells.dictionary.to_pylist():
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = array("i", merge_word(word, shared.value)).tobytes()
                    found.append(ids)
                sizes = np.array([len(x) // 4 for x in found], np.int64)
                ends = np.concatenate(([0], np.cumsum(sizes)))
                index = cells.indices.to_numpy()
                ids = pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(found), np.int32)).take(pa.array(index)).flatten()
                words = np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())))
                tokens = np.concatenate(([0], np.cumsum(sizes[index])))[words]
                yield pa.record_batch({
                    **{name: rows.column(name).cast(pa.int64()) for name in ("doc_id", *keep)},
                    "ids": pa.ListArray.from_arrays(tokens.astype(np.int32), ids),
                })

    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(word_pattern(docs.sparkSession)), 0)
    schema = ", ".join(f"{name} long" for name in ("doc_id", *keep)) + ", ids array<int>"
    return docs.select("doc_id", *keep, words.alias("words")).mapInArrow(apply, schema)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of ids stands for: their pieces, concatenated.

    No ids give no bytes; null stays null.  An id without a piece is an error.
    """
    pieces = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.hex()
    # One literal that Spark splits once, instead of a literal per piece.
    table = F.split(F.lit(",".join(pieces)), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.element_at(table, i + 1)), ""))


def digests(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per text the number of ids and digests of the ids and of the decoded bytes."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def encode_checked(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode every text and decode it again: ``doc_id, ids, n_tokens, n_bytes`` (length of the decoded text).

    A text that does not come back as it was stops the job.
    """
    texts = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit("")).cast("binary")).alias("before"), "text")
    encoded = encode(texts, ranks, keep=("before",)).withColumn("decoded", decode(F.col("ids"), ranks))
    wrong = F.raise_error(F.concat(F.lit("decoding changed document "), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))))
    checked = F.when(F.xxhash64("decoded") == F.col("before"), F.octet_length("decoded")).otherwise(wrong.cast("int"))
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), checked.alias("n_bytes"))
