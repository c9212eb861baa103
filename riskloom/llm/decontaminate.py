"""Find documents that hold a benchmark item, word for word or nearly.

Each item is compared with windows of its own size. A window and an item get a fingerprint of 64
bits, by majority over their words' hashes; fingerprints of like texts differ in few bits. The
items' fingerprints are indexed by 16 blocks of 4 bits: two fingerprints that differ in at most 15
bits agree on one block at least, so the index misses none within that radius. Each pair it gives
is then decided on the exact weighted shingles.

A window that shares no shingle with any item cannot be alike, so only the stretches around
shared shingles are fingerprinted, at every word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.hashing import in_small_batches, portions, shingles, utf8, words

RADIUS, BLOCKS, BLOCK_BITS = 15, 16, 4
#: Items that are indexed, and sent to all executors, at once; more make more passes.
ITEMS = 20_000

_PART_OF_WORD = np.zeros(256, bool)
_PART_OF_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return words(*utf8(pa.array([t.lower() for t in texts], pa.large_string())), _PART_OF_WORD)


def _fingerprints(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Majority of each bit over words [start, end), from the running sums of the bits."""
    major = 2 * (sums[end] - sums[start]) > (end - start)[:, None]
    return np.packbits(major, axis=1).view(np.uint64).ravel()


def _bit_sums(hashes: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64), axis=0, out=sums[1:])
    return sums


class ItemIndex:
    """The items' shingles, and their fingerprints by length and block."""

    def __init__(self, items: list[tuple[int, str]], k: int):
        self.k = k
        hashes, before = _word_hashes([text for _, text in items])
        size = np.diff(before)
        self.ids = np.array([i for i, _ in items], np.int64)
        token, owner = shingles(hashes, before, k)
        token = token[size[owner] >= k]
        self.shingles = np.unique(token)
        self.filter = np.zeros(1 << 22, bool)
        self.filter[self.shingles >> np.uint64(42)] = True
        self.weights = [self.weigh(hashes[a:b]) for a, b in zip(before, before[1:])]
        self.prints = (_fingerprints(_bit_sums(hashes), before[:-1], before[1:]) if len(items)
                       else np.empty(0, np.uint64))
        self.by_length = {}
        for length in np.unique(size[size >= k]):
            own = np.flatnonzero(size == length)
            blocks = []
            for b in range(BLOCKS):
                value = self.block(self.prints[own], b)
                order = np.argsort(value, kind="stable")
                blocks.append((own[order], np.searchsorted(value[order], np.arange(17))))
            self.by_length[int(length)] = blocks

    @staticmethod
    def block(prints: np.ndarray, b: int) -> np.ndarray:
        return ((prints >> np.uint64(BLOCK_BITS * b)) & np.uint64(15)).astype(np.int64)

    def weigh(self, hashes: np.ndarray) -> Counter:
        """A stretch's shingles, each weighted by how often it stands there."""
        return Counter(shingles(hashes, np.array([0, len(hashes)]), self.k)[0].tolist())

    def within_radius(self, prints: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a fingerprint and an item of the length that differ in few bits."""
        left, right = [], []
        for b, (items, cuts) in enumerate(self.by_length[length]):
            value = self.block(prints, b)
            count = cuts[value + 1] - cuts[value]
            row = np.repeat(np.arange(len(prints)), count)
            at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + cuts[value][row]
            near = np.bitwise_count(prints[row] ^ self.prints[items[at]]) <= RADIUS
            left.append(row[near])
            right.append(items[at][near])
        pairs = np.unique(np.stack([np.concatenate(left), np.concatenate(right)]), axis=1)
        return pairs[0], pairs[1]

    def matches(self, texts: list[str], least: float) -> list[list[tuple[int, float, int, int]]]:
        """For each text its (item, similarity, first word, word count), the best for each item."""
        hashes, before = _word_hashes(texts)
        found: list[dict[int, tuple]] = [{} for _ in texts]
        token, text = shingles(hashes, before, self.k)
        maybe = np.flatnonzero(self.filter[token >> np.uint64(42)])
        hit = maybe[np.isin(token[maybe], self.shingles)]
        text = text[hit]
        # Shingles are numbered through; turn the number into the index of the first word.
        runs = np.maximum(np.diff(before) - self.k + 1, np.minimum(np.diff(before), 1))
        word = hit - (np.cumsum(runs) - runs)[text] + before[text]
        if not len(hit):
            return [[] for _ in texts]
        longest = max(self.by_length)
        cover = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(cover, np.maximum(word - longest, before[text]), 1)
        np.add.at(cover, np.minimum(word + longest, before[text + 1]), -1)
        near = np.cumsum(cover[:-1]) > 0
        place = np.cumsum(np.append(0, near))
        kept = np.flatnonzero(near)
        sums = _bit_sums(hashes[kept])
        for length in self.by_length:
            edge = np.zeros(len(kept) + 1, np.int64)
            np.add.at(edge, place[np.maximum(word - length + self.k, before[text])], 1)
            np.add.at(edge, place[word + 1], -1)
            start = kept[np.cumsum(edge[:-1]) > 0]
            doc = np.searchsorted(before, start, "right") - 1
            end = np.minimum(start + length, before[doc + 1])
            full = end - start >= least * length
            start, end, doc = start[full], end[full], doc[full]
            for row, item in zip(*self.within_radius(
                    _fingerprints(sums, place[start], place[end]), length)):
                own, want = self.weigh(hashes[start[row]:end[row]]), self.weights[item]
                common = (own & want).total()
                alike = common / (own.total() + want.total() - common)
                best = found[doc[row]]
                if alike >= least and alike > best.get(item, (0, 0.0))[1]:
                    best[item] = (int(self.ids[item]), alike, int(start[row] - before[doc[row]]),
                                  int(end[row] - start[row]))
        return [sorted(f.values()) for f in found]


def find_benchmark_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text", item_col: str = "item_id",
                         item_text_col: str = "text", words: int = 5, least: float = 0.8
                         ) -> DataFrame:
    """One row per document id: ``matches``, the items it holds with similarity, first word and
    word count of the best window, by item; and ``contaminated``, whether there are any.

    Words are runs of letters and digits, lower-cased. The similarity of a window and an item is
    the weight of the shingles of ``words`` words that both hold over the weight of all that
    either holds, each weighted by how often it stands there. Items without text or of fewer than
    ``words`` words say nothing and match nothing; so do null and empty documents. Rows that repeat a
    document id are taken together. Without items or documents nothing matches. Other columns are
    not read.

    Every document is read whole, once for each 20,000 items.
    """
    questions = items.select(F.col(item_col).cast("long").alias("item"),
                             F.col(item_text_col).alias("text")).dropna().distinct()
    rounds = max(1, -(-questions.count() // ITEMS))
    texts = in_small_batches(docs).select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = "array<struct<item_id:long,similarity:double,first_word:int,n_words:int>>"
    schema = f"`{id_col}` {texts.schema[id_col].dataType.simpleString()}, matches {kind}"
    found = None
    for r in range(rounds):
        part = questions.filter(F.pmod(F.xxhash64("item"), F.lit(rounds)) == r)
        index = ItemIndex([tuple(row) for row in part.collect()], words)
        sent = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            kinds = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()),
                                        ("first_word", pa.int32()), ("n_words", pa.int32())]))
            for batch in portions(batches, 1):
                rows = sent.value.matches(batch.column(1).to_pylist(), least)
                names = ("item_id", "similarity", "first_word", "n_words")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([[dict(zip(names, m)) for m in r] for r in rows],
                                               kinds)], [id_col, "matches"])

        one = texts.mapInArrow(search, schema)
        found = one if found is None else found.union(one)
    return (found.groupBy(id_col)
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("matches")))).alias("matches"))
            .withColumn("contaminated", F.size("matches") > 0))
