"""Hashes of words and byte windows for whole Arrow batches of text, with numpy.

A text's bytes become random 64-bit numbers, weighted by powers of an odd constant and summed up
from the left. The hash of any stretch is then a difference of two sums times an inverse power,
so equal stretches hash alike wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BYTES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
ODD = 0x9E3779B97F4A7C15
#: Bytes hashed at once; the working arrays then stay in the processor's cache.
BLOCK = 1 << 17


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ODD and of its inverse, up to n - 1."""
    both = []
    for base in (ODD, pow(ODD, -1, 2**64)):
        row = np.full(n, base, np.uint64)
        row[0] = 1
        both.append(np.cumprod(row))
    return both[0], both[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; a bijection."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts of a string column as one array of bytes, and where each text starts and the
    last one ends. The column must hold no nulls."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def in_small_batches(docs: DataFrame) -> DataFrame:
    """The same rows; from now on the session hands Python at most a thousand rows at once. With
    the usual ten thousand, long texts fill an executor outside its heap."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(docs.sparkSession.conf.get(name, "10000")) <= 1000:
        docs.sparkSession.conf.set(name, "1000")
    return docs


def portions(batches: Iterator[pa.RecordBatch], column: int, size: int = 4 << 20
             ) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of about ``size`` bytes of text, with one row at least and 2^14
    at most, so that memory does not depend on how many long texts a batch holds."""
    for batch in batches:
        ends = utf8(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
            stop = min(stop, at + (1 << 14))
            yield batch.slice(at, stop - at)
            at = stop
        pa.default_memory_pool().release_unused()


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = max(len(data) + 1, 2 * BLOCK)
    powers, inverse = _powers(1 << (size - 1).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * powers[:len(data)], out=sums[1:])
    return sums, inverse


def stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each data[start:end]; starts and ends must ascend."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, base + BLOCK, "right")))
        sums, inverse = _sums(data[base:ends[stop - 1]])
        first, last = starts[at:stop] - base, ends[at:stop] - base
        out[at:stop] = mix((sums[last] - sums[first]) * inverse[first]
                           + (last - first).astype(np.uint64))
        at = stop
    return out


def windows(data: np.ndarray, length: int) -> np.ndarray:
    """The hash of every window of ``length`` bytes, by start."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    sums, inverse = _sums(data)
    return mix((sums[length:] - sums[:-length]) * inverse[:len(data) - length + 1])


def words(data: np.ndarray, offsets: np.ndarray, part_of_word: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and how many words stand before each text's start.

    ``part_of_word`` says for each byte value whether it belongs to words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = part_of_word[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    return stretches(data, starts, ends), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, before: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of k words within a text, and the index of its text.

    A text of fewer words, but one at least, gives its whole sequence as one shingle."""
    counts = np.diff(before)
    runs = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), runs)
    start = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + before[text]
    room = np.repeat(before[1:], runs)
    padded = np.append(hashes, np.zeros(k, np.uint64))
    out = np.zeros(len(start), np.uint64)
    for i in range(k):
        out = mix(out + np.where(start + i < room, padded[start + i], np.uint64(i + 1)))
    return out, text
