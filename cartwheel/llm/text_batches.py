"""Words and hashes of whole text columns, computed on Arrow buffers with numpy.

The functions work on a batch of texts at once: the UTF-8 bytes of all texts
lie in one array, and words are spans of it.  Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in groups of about this many bytes, to bound the memory of a task.
CHUNK_BYTES = 1 << 20

_PRIME = np.uint64(0x9E3779B97F4A7C15 | 1)
_POWERS = np.ones(1, np.uint64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that all their bits look random (splitmix64)."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes in the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


def byte_codes(lower: bool = True) -> np.ndarray:
    """A random 64-bit code per byte; with ``lower``, A-Z share the codes of a-z."""
    codes = mix(np.arange(256, dtype=np.uint64), 7)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


def text_chunks(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows of about ``max_bytes`` of text.

    Yields the rows, the bytes of their texts and the offsets of the texts in
    them.  A text longer than ``max_bytes`` comes whole, in a run of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word: a longest run of ``inside`` bytes within a text."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    member = inside[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    begins = member & np.concatenate(([True], ~member[:-1] | cut[1:-1]))
    stops = member & np.concatenate((~member[1:] | cut[1:-1], [True]))
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def span_sums(data: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which :func:`span_hashes` reads the hash of any span."""
    global _POWERS
    if len(_POWERS) < len(data) + 1:
        steps = np.full(max(len(data) + 1, CHUNK_BYTES + 1), _PRIME, np.uint64)
        steps[0] = 1
        _POWERS = np.multiply.accumulate(steps)
    powers = _POWERS[: len(data) + 1]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers[:-1], out=sums[1:])
    return sums, powers


def span_hashes(sums: np.ndarray, powers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span lies."""
    # Scaling to the common last power makes the hash independent of the position.
    return mix((sums[ends] - sums[starts]) * powers[len(powers) - 1 - starts] * _inverse_tail(len(powers) - 1))


def _inverse_tail(length: int) -> np.uint64:
    """The inverse of the hash base to the power ``length``, modulo 2**64."""
    return np.uint64(pow(pow(int(_PRIME), length, 1 << 64), -1, 1 << 64))
