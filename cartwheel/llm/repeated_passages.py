"""Remove byte passages that occur earlier, with a run-compressed suffix index.

Every window of ``length`` bytes is dealt by the smallest hash among its grams,
so equal windows meet wherever they lie.  Neighbouring windows with the same
smallest gram travel together as a segment.  Grams that occur only once in the
corpus rule out a repeat, and where all segments of a gram are equal, their
digests settle it; so most text is never moved.  The segments that are left,
different surroundings of the same gram, are indexed by a run-length compressed Burrows-Wheeler transform
and streamed through it to find which of their windows match an earlier one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.components import stored
from cartwheel.llm.text_batches import byte_codes, span_hashes, span_sums, text_chunks

#: Bytes of a passage that must recur to be removed.
LENGTH = 100
#: Bytes of the grams that windows are dealt by.
GRAM = 32
#: Sets of grams are sent to every task as bit maps of this fixed size (16 MB each).
BITS = 27
#: Segments that one task indexes together, about.
TASK_SEGMENTS = 40_000
#: Grams more frequent than this, and than a millionth of all, are frequent: their
#: windows are compared one by one, by digest, which spreads them over all tasks.
FREQUENT = 20_000

_SPAN = LENGTH - GRAM + 1  # grams in a window
_CODES = byte_codes(lower=False)


def _sliding(values: np.ndarray, size: int, combine: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``size`` neighbours, by doubling the number combined."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def gram_minima(data: np.ndarray, offsets: np.ndarray) -> tuple:
    """For every window its start and smallest gram; for the grams that are smallest somewhere, place and hash.

    Windows lie within one text.
    """
    none = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    if len(data) < LENGTH:
        return (*none, *none)
    places = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(*span_sums(data, _CODES), places, places + GRAM)
    least = _sliding(grams, _SPAN, np.minimum)
    within = np.zeros(len(data) + 1, np.int32)
    for i in np.flatnonzero(np.diff(offsets) > 0):
        within[offsets[i] : max(offsets[i + 1] - LENGTH + 1, offsets[i])] = 1
    inside = within[: len(least)] > 0
    highest = np.where(inside, least, 0)
    # A gram is the smallest of some window if it equals the greatest minimum of the windows around it.
    edge = np.zeros(_SPAN - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate((edge, highest, edge)), _SPAN, np.maximum) == grams)
    starts = np.flatnonzero(inside)
    return starts, least[starts], chosen, grams[chosen]


def repeated_grams(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Bit maps of the grams of several segments and of several different ones, the frequent grams, and the number of segments."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_chunks(batches, "text"):
            at, windows, gram, twice = segments(data, offsets)
            digest = span_hashes(*span_sums(data, _CODES), at, at + windows + LENGTH - 1)
            # A segment that may repeat itself counts as two different ones.
            gram, digest = np.concatenate((gram, gram[twice])), np.concatenate((digest, ~digest[twice]))
            yield pa.record_batch({"gram": gram.view(np.int64), "digest": digest.view(np.int64)})

    grams = docs.select("text").mapInArrow(measure, "gram long, digest long").groupBy("gram")
    grams = grams.agg(F.count(F.lit(1)).alias("times"), F.min("digest").alias("low"), F.max("digest").alias("high"))
    grams = stored(grams.where("times > 1").select("gram", "times", F.expr("low <> high").alias("mixed")), "repeated-grams")
    total = grams.agg(F.sum("times")).first()[0] or 0
    often = F.col("times") > max(FREQUENT, total // 1_000_000)
    frequent = grams.where(often & F.col("mixed")).select("gram").collect()  # a million at most
    frequent = np.sort(np.array([row["gram"] for row in frequent], np.int64).view(np.uint64))
    return bit_map(grams), bit_map(grams.where("mixed")), frequent, total


def bit_map(grams: DataFrame) -> np.ndarray:
    """A map of :data:`BITS` address bits with the bits of the grams set."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = {}
        for batch in batches:
            spot = batch.column("gram").to_numpy().view(np.uint64) >> np.uint64(64 - BITS)
            for part in np.unique(spot >> np.uint64(BITS - 6)):
                own = spot[spot >> np.uint64(BITS - 6) == part] & np.uint64((1 << (BITS - 6)) - 1)
                slices.setdefault(int(part), np.zeros(1 << (BITS - 6), bool))[own.astype(np.int64)] = True
        for part, found in slices.items():
            yield pa.record_batch({"part": [part], "bits": [np.packbits(found).tobytes()]})

    dealt = grams.select("gram").repartition(64, F.shiftrightunsigned("gram", 58))
    marked = np.zeros(1 << (BITS - 3), np.uint8)
    size = len(marked) // 64
    for row in dealt.mapInArrow(mark, "part long, bits binary").toLocalIterator():
        marked[row["part"] * size : (row["part"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return marked


def is_marked(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Whether the bits of the grams are set: true for every marked gram, and rarely for another."""
    spot = grams >> np.uint64(64 - BITS)
    return (bits[(spot >> np.uint64(3)).astype(np.int64)] >> (7 - (spot & np.uint64(7))).astype(np.uint8)) & 1 > 0


def segments(data: np.ndarray, offsets: np.ndarray, repeated: np.ndarray | None = None, frequent: np.ndarray = np.zeros(0, np.uint64)) -> tuple:
    """Segments of windows: start, number of windows, gram, and whether a segment may repeat itself.

    With a bit map of ``repeated`` grams, only their segments; windows of
    ``frequent`` grams are segments of their own.
    """
    starts, least, chosen, grams = gram_minima(data, offsets)
    if repeated is not None:
        within = is_marked(repeated, least)
        starts, least = starts[within], least[within]
    if not len(starts):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, bool))
    often = np.isin(least, frequent)
    new = np.ones(len(starts), bool)
    new[1:] = (starts[1:] != starts[:-1] + 1) | (least[1:] != least[:-1]) | often[1:]
    first = np.flatnonzero(new)
    place = np.arange(len(starts)) - np.repeat(first, np.diff(np.append(first, len(starts))))
    first = np.flatnonzero(place % _SPAN == 0)  # in periodic text, runs are cut
    at, windows, gram = starts[first], np.diff(np.append(first, len(starts))), least[first]
    # A segment that holds its gram twice may repeat itself.
    low, high = np.searchsorted(chosen, at), np.searchsorted(chosen, at + windows + _SPAN - 1)
    number = high - low
    owner = np.repeat(np.arange(len(at)), number)
    spots = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number) + low[owner]
    twice = np.bincount(owner[grams[spots] == gram[owner]], minlength=len(at)) > 1
    return at, windows, gram, twice & ~often[first]


class RunIndex:
    """A Burrows-Wheeler transform of texts, kept as its runs, with the places where long matches begin.

    ``texts`` are in the order in which they count as earlier.  Row ``i`` of the
    transform is the end of text ``i``; a step from a row leads to the row of
    the suffix that is one byte longer.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray, length: int) -> None:
        size = len(data) + len(ends)
        text = np.repeat(np.arange(len(ends)), np.diff(np.concatenate(([0], ends))) + 1)
        symbols = np.zeros(size, np.int64)
        stops = ends + np.arange(len(ends))
        symbols[np.setdiff1d(np.arange(size), stops, assume_unique=True)] = data.astype(np.int64) + 1
        rest = np.repeat(stops, np.diff(np.concatenate(([-1], stops)))) - np.arange(size)  # bytes to the end of the text
        # Order suffixes by five symbols, then by twice as many in each round; ends of texts order as the texts.
        rank, same = np.zeros(size, np.int64), None
        for i in range(5):
            rank = rank * 257 + np.where(i <= rest, symbols[np.minimum(np.arange(size) + i, size - 1)], 0)
        rank = np.unique(rank * len(ends) + np.where(rest < 5, text, 0), return_inverse=True)[1]
        width = 5
        while rank.max() < size - 1:
            if width * 2 > length and same is None:
                same = self._alike(rank, rest, length, width)
            following = np.where(rest >= width, rank[np.minimum(np.arange(size) + width, size - 1)] + 1, 0)
            rank = np.unique(rank * (size + 1) + following, return_inverse=True)[1]
            width *= 2
        order = np.argsort(rank)
        before = np.where(order > 0, symbols[order - 1], 0)
        before = np.where(np.isin(order, np.concatenate(([0], stops[:-1] + 1))), 0, before)
        heads = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
        lengths = np.diff(np.append(heads, size))
        # Where the first row of each run leads: smaller symbols first, then earlier runs.
        by_symbol = np.argsort(before[heads], kind="stable")
        leads = np.empty(len(heads), np.int64)
        leads[by_symbol] = np.cumsum(lengths[by_symbol]) - lengths[by_symbol]
        self.heads, self.leads = heads, leads
        # Intervals of rows whose suffixes share ``length`` bytes, and the earliest place among them.
        self.lows = self.highs = self.earliest = np.zeros(0, np.int64)
        if same is not None:
            group = same[order]
            edge = np.flatnonzero(np.concatenate(([True], (group[1:] != group[:-1]) | (group[1:] < 0))))
            count = np.diff(np.append(edge, size))
            several = count > 1
            self.earliest = np.minimum.reduceat(order, edge)[several]
            self.lows, self.highs = edge[several], (edge + count)[several]

    @staticmethod
    def _alike(rank: np.ndarray, rest: np.ndarray, length: int, width: int) -> np.ndarray:
        """A number per suffix that equal beginnings of ``length`` bytes share; -1 for shorter suffixes."""
        long = np.flatnonzero(rest >= length)
        pair = rank[long] * (len(rank) + 1) + rank[long + length - width]
        same = np.full(len(rank), -1, np.int64)
        same[long] = np.unique(pair, return_inverse=True)[1]
        return same

    def step(self, rows: np.ndarray) -> np.ndarray:
        """From suffixes to those that start one byte earlier."""
        run = np.searchsorted(self.heads, rows, "right") - 1
        return self.leads[run] + rows - self.heads[run]

    def earlier_matches(self, ends: np.ndarray) -> np.ndarray:
        """For every byte of the indexed texts, whether a long match that starts there also starts earlier.

        All texts are streamed backwards at once, a byte in each step.
        """
        stops = ends + np.arange(len(ends))
        begins = np.concatenate(([0], stops[:-1] + 1))
        found = np.zeros(stops[-1] + 1 if len(stops) else 0, bool)
        place, rows, begin = stops.copy(), np.arange(len(ends)), begins
        while len(self.lows):
            going = place > begin
            place, rows, begin = place[going] - 1, self.step(rows[going]), begin[going]
            if not len(place):
                break
            interval = np.searchsorted(self.lows, rows, "right") - 1
            match = (interval >= 0) & (rows < self.highs[interval]) & (self.earliest[interval] != place)
            found[place[match]] = True
        return np.delete(found, stops)


def covered_windows(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of segments that start earlier, too: document, first window and number of windows in a row.

    Segments of a gram have ``doc_id, at, windows, gram, digest, twice`` and ``text``;
    those without a text are known by their digest only.
    """
    order = np.lexsort((rows["at"].to_numpy(), rows["doc_id"].to_numpy()))
    rows = rows.take(pa.array(order))
    ids, at, windows = (rows[x].to_numpy() for x in ("doc_id", "at", "windows"))
    gram, digest, twice = rows["gram"].to_numpy(), rows["digest"].to_numpy(), rows["twice"].to_numpy()
    content = np.stack((gram, digest, windows), 1)
    _, first, number = np.unique(content, axis=0, return_index=True, return_inverse=True)
    again = first[number.ravel()] != np.arange(len(ids))
    # Different segments of one gram, or segments that may repeat themselves, are indexed.
    _, of_gram, contents = np.unique(gram[first], return_inverse=True, return_counts=True)
    chosen = np.sort(first[(contents[of_gram.ravel()] > 1) | twice[first]])
    texts = rows["text"].take(pa.array(chosen)).drop_null().combine_chunks()
    chosen = chosen[rows["text"].take(pa.array(chosen)).is_valid().to_numpy()]
    out = [(ids[again], at[again], windows[again])]
    if len(chosen):
        (_, data, offsets), = text_chunks([pa.record_batch({"text": texts.cast(pa.large_binary())})], "text", 1 << 62)
        found = RunIndex(data, offsets[1:], LENGTH).earlier_matches(offsets[1:])
        edges = np.flatnonzero(np.diff(np.concatenate(([False], found, [False])).astype(np.int8)))
        begin, end = edges[::2], edges[1::2]
        # No match starts in the last bytes of a segment, so runs do not cross segments.
        owner = np.searchsorted(offsets, begin, "right") - 1
        out.append((ids[chosen[owner]], at[chosen[owner]] + begin - offsets[owner], end - begin))
    return tuple(np.concatenate(x) for x in zip(*out))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Runs of windows of :data:`LENGTH` bytes that also start earlier: ``doc_id, at, windows``.

    Earlier means in a document of smaller ``doc_id`` or earlier in the same
    one.  Texts are UTF-8 bytes; windows do not cross documents.
    """
    spark = docs.sparkSession
    *known, total = repeated_grams(docs)
    shared = spark.sparkContext.broadcast(known)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, mixed, frequent = shared.value
        for rows, data, offsets in text_chunks(batches, "text"):
            at, windows, gram, twice = segments(data, offsets, repeated, frequent)
            digest = span_hashes(*span_sums(data, _CODES), at, at + windows + LENGTH - 1)
            single = np.isin(gram, frequent)
            settled = single | ~is_marked(mixed, gram)  # by digests alone
            gram = np.where(single, digest, gram)
            owner = np.searchsorted(offsets, at, "right") - 1
            ids = rows.column("doc_id").cast(pa.int64()).to_numpy()[owner]
            place = at - offsets[owner]
            # Of equal segments in these texts only the first one travels on; the others are covered.
            order = np.lexsort((place, ids, windows, digest, gram))
            again = np.zeros(len(at), bool)
            equal = lambda x: x[order[1:]] == x[order[:-1]]
            again[order[1:]] = equal(gram) & equal(digest) & equal(windows)
            # Covered windows of frequent grams lie next to each other: together they are one row.
            joins = again & single
            joins[1:] &= joins[:-1] & (owner[1:] == owner[:-1]) & (at[1:] == at[:-1] + 1)
            joins[:1] = False
            first = np.flatnonzero(~joins)
            windows = np.add.reduceat(windows, first) if len(first) else windows
            at, place, ids, gram, digest, twice, again, settled = (x[first] for x in (at, place, ids, gram, digest, twice, again, settled))
            ends = at + windows + LENGTH - 1
            whole = data.tobytes()
            texts = [None if skip else whole[a:b] for a, b, skip in zip(at.tolist(), ends.tolist(), (again | settled).tolist())]
            yield pa.record_batch({
                "doc_id": ids, "at": place, "windows": windows.astype(np.int64), "gram": gram.view(np.int64),
                "digest": digest.view(np.int64), "twice": twice, "covered": again, "text": pa.array(texts, pa.binary()),
            })

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = []
        for batch in batches:
            covered = batch.column("covered")
            done = batch.filter(covered)
            if done.num_rows:
                yield done.select(["doc_id", "at", "windows"])
            kept.append(batch.filter(pa.compute.invert(covered)))
        if kept:
            ids, at, windows = covered_windows(pa.Table.from_batches(kept))
            yield pa.record_batch({"doc_id": ids, "at": at, "windows": windows})

    kind = "doc_id long, at long, windows long, gram long, digest long, twice boolean, covered boolean, text binary"
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // TASK_SEGMENTS + 1)
    # Covered segments need no company, so they are dealt by their document.
    dealt = docs.select("doc_id", "text").mapInArrow(cut, kind)
    dealt = dealt.repartition(tasks, F.when(F.col("covered"), F.col("doc_id")).otherwise(F.col("gram")))
    return dealt.mapInArrow(match, "doc_id long, at long, windows long")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut out every byte that lies in a passage of :data:`LENGTH` bytes which also starts earlier.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (removed runs) and ``kept``,
    the bytes that stay.  Passages are judged on the input, not on what is left.
    Null texts are empty.  Rows without ``doc_id`` are left out; ``doc_id`` must
    be unique, otherwise what one row repeats is cut from all rows of that id.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    spans = repeated_passages(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("at", "windows"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, "text"):
            found = []
            for spans, begin, end in zip(rows.column("spans").to_pylist(), offsets, offsets[1:]):
                text, kept, done, removed, runs = data[begin:end].tobytes(), [], 0, 0, 0
                stop = None
                for span in spans or ():
                    if stop is None or span["at"] > stop:
                        kept.append(text[stop or 0 : span["at"]])
                        runs, done = runs + 1, span["at"]
                    stop = max(stop or 0, span["at"] + span["windows"] + LENGTH - 1)
                kept.append(text[stop or 0 :])
                left = b"".join(kept)
                found.append((len(text), len(text) - len(left), runs, left))
            columns = list(zip(*found))
            yield pa.record_batch({
                "doc_id": rows.column("doc_id").cast(pa.int64()), "n_bytes": pa.array(columns[0], pa.int64()),
                "n_removed": pa.array(columns[1], pa.int64()), "n_spans": pa.array(columns[2], pa.int64()), "kept": pa.array(columns[3], pa.binary()),
            })

    return docs.join(spans, "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
