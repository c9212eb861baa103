"""Link documents whose sets of word n-grams are alike, by a prefix-filtered set join.

All shingles follow one order, rare ones first, so two sets that are alike enough must share
tokens near their heads. With ``least`` as the similarity and n tokens in a set, two such sets
share at least two of the first n - ceil(least * n) + 2 tokens of each. So this extended prefix is
indexed: a rare token by itself, and frequent ones only in pairs, as two sets that share no rare
token there share two frequent ones. How frequent a token is comes from counts over all
documents, kept for a fixed number of token classes.

Sets that meet under an index key are first compared by a small parity sketch, which can tell
that two sets are too far apart but never parts sets that are alike. What is left is gathered into
candidate groups, and inside these every link is decided on the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import components
from riskloom.llm.hashing import in_small_batches, mix, portions, shingles, utf8, words
from riskloom.session import cut_lineage

#: Token classes for the counts, as bits of the token's hash.
CLASS_BITS = 18
#: A token of a class this much above the middle one is frequent.
FREQUENT = 1000
#: Sets under one index key that are compared by sketch; beyond, all go to one candidate group.
SKETCHED = 1000
#: Documents of a candidate group that meet in one task.
BLOCK_DOCS = 1024
LOW = np.uint64(0xFFFFFFFF)

_PART_OF_WORD = np.ones(256, bool)
_PART_OF_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _tokens(column: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingle hashes of texts and the index of each one's text."""
    data, offsets = utf8(column)
    return shingles(*words(_LOWER[data], offsets, _PART_OF_WORD), k)


def _count_classes(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << CLASS_BITS, np.int64)
    for batch in portions(batches, 1):
        token, _ = _tokens(batch.column(1), k)
        counts += np.bincount(token >> np.uint64(64 - CLASS_BITS), minlength=len(counts))
    held = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["class", "n"])


def _class_order(texts: DataFrame, k: int) -> tuple[np.ndarray, int]:
    """The rank of each token class by its count, and the first rank that counts as frequent."""
    total = (texts.mapInArrow(partial(_count_classes, k=k), "class long, n long")
             .groupBy("class").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(1 << CLASS_BITS, np.int64)
    counts[total["class"].to_numpy()] = total["n"].to_numpy()
    order = np.argsort(counts, kind="stable")
    rank = np.empty(len(order), np.uint64)
    rank[order] = np.arange(len(order))
    return rank, int(np.searchsorted(counts[order], np.median(counts) + FREQUENT, "right"))


def _sets(batches: Iterator[pa.RecordBatch], k: int, least: tuple[int, int], rank: np.ndarray,
          frequent: int) -> Iterator[pa.RecordBatch]:
    """Size, signature, index keys and sketch of each text's shingle set."""
    bits = CLASS_BITS + 32
    for batch in portions(batches, 1):
        token, text = _tokens(batch.column(1), k)
        token = (rank[token >> np.uint64(64 - CLASS_BITS)] << np.uint64(32)) | (token & LOW)
        both = np.sort((text.astype(np.uint64) << np.uint64(bits)) | token)
        both = both[np.append(True, both[1:] != both[:-1])] if len(both) else both
        text = (both >> np.uint64(bits)).astype(np.int64)
        token = both & np.uint64((1 << bits) - 1)
        size = np.bincount(text, minlength=batch.num_rows)
        start = np.cumsum(size) - size
        spread = mix(token + np.uint64(1))
        sums = [np.append(np.uint64(0), np.cumsum(s, dtype=np.uint64))
                for s in (spread, mix(spread + np.uint64(1)))]
        signature = [(s[start + size] - s[start]).view(np.int64) for s in sums]

        width = np.maximum(64, 1 << np.ceil(np.log2(np.maximum(size, 1))).astype(np.int64))
        base = np.cumsum(width) - width
        odd = np.bincount(base[text] + (spread & (width[text] - 1).astype(np.uint64))
                          .astype(np.int64), minlength=width.sum()) & 1
        sketch = np.packbits(odd.astype(np.uint8)).tobytes()

        prefix = np.minimum(size, size - -(-least[0] * size // least[1]) + 2)
        head = np.arange(len(token)) - start[text] < prefix[text]
        rare = (token >> np.uint64(32)) < frequent
        single = head & rare
        keys, owner = [spread[single]], [text[single]]
        common, whose = spread[head & ~rare], text[head & ~rare]
        cuts = np.searchsorted(whose, np.arange(batch.num_rows + 1))
        for t in np.flatnonzero(np.diff(cuts) > 1):
            own = common[cuts[t]:cuts[t + 1]]
            for i in range(len(own) - 1):
                keys.append(mix(own[i] + mix(own[i + 1:])))
                owner.append(np.full(len(own) - 1 - i, t))
        keys, owner = np.concatenate(keys), np.concatenate(owner)
        keys = keys[np.argsort(owner, kind="stable")].view(np.int64)
        ends = np.append(0, np.cumsum(np.bincount(owner, minlength=batch.num_rows)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(size), *map(pa.array, signature),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys)),
             pa.array([sketch[b // 8:(b + w) // 8] for b, w in zip(base, width)], pa.binary())],
            ["id", "size", "sum_a", "sum_b", "keys", "sketch"])


def _find(parent: dict, x):
    while parent.setdefault(x, x) != x:
        parent[x] = x = parent[parent[x]]
    return x


def _fold(sketch: int, width: int, to: int) -> int:
    """The sketch of the same set in fewer bits."""
    while width > to:
        width //= 2
        sketch = (sketch >> width) ^ (sketch & ((1 << width) - 1))
    return sketch


def _near(table: pa.Table, least: tuple[int, int]) -> pa.Table:
    """Links that join all sets under one key whose sketches leave room for the similarity."""
    parent: dict[int, int] = {}
    found = []
    columns = (table[c].to_pylist() for c in ("key", "id", "size", "sketch"))
    rows = sorted(zip(*columns), key=lambda r: r[:2])
    start = 0
    for stop in range(1, len(rows) + 1):
        if stop < len(rows) and rows[stop][0] == rows[start][0]:
            continue
        group = [(i, n, int.from_bytes(s, "little"), 8 * len(s)) for _, i, n, s in rows[start:stop]]
        for x, (i, n, s, w) in enumerate(group):
            for j, m, t, v in group[x + 1:]:
                if least[0] * max(n, m) <= least[1] * min(n, m) and _find(parent, i) != _find(parent, j):
                    to = min(w, v)
                    apart = (_fold(s, w, to) ^ _fold(t, v, to)).bit_count()
                    if apart * (least[1] + least[0]) <= (least[1] - least[0]) * (n + m):
                        parent[_find(parent, j)] = _find(parent, i)
                        found.append((i, j))
        start = stop
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                     "b": pa.array([b for _, b in found], pa.int64())})


def _decide(table: pa.Table, k: int, least: tuple[int, int]) -> pa.Table:
    """Links that join all documents of a candidate group connected by true similarity."""
    order = np.lexsort((table["id"].to_numpy(), table["group"].to_numpy()))
    table = table.take(pa.array(order)).combine_chunks()
    group, ids = table["group"].to_numpy(), table["id"].to_numpy()
    cuts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    left, right = [], []
    for start, stop in zip(cuts, np.append(cuts[1:], len(ids))):
        token, text = _tokens(pa.concat_arrays(table["text"].slice(start, stop - start).chunks), k)
        order = np.lexsort((token, text))
        token, text = token[order], text[order]
        new = np.append(True, (token[1:] != token[:-1]) | (text[1:] != text[:-1]))
        token, text = np.unique(token[new], return_inverse=True)[1], text[new]
        size = np.bincount(text, minlength=stop - start)
        first = np.cumsum(size) - size
        label, done = np.arange(stop - start), np.zeros(stop - start, bool)
        while True:
            # A pair is settled once one side was compared, or both are joined already.
            largest = np.bincount(label).argmax()
            waiting = np.flatnonzero(~done & (label != largest))
            if not len(waiting):
                break
            x = waiting[0]
            done[x] = True
            mark = np.zeros(token.max() + 1, np.int64)
            mark[token[first[x]:first[x] + size[x]]] = 1
            common = np.add.reduceat(mark[token], first)
            alike = (common * least[1] >= least[0] * (size + size[x] - common)) & (label != label[x])
            if alike.any():
                left.append(np.full(alike.sum(), ids[start + x]))
                right.append(ids[start:stop][alike])
                label[np.isin(label, label[alike])] = label[x]
    none = np.empty(0, np.int64)
    return pa.table({"a": np.concatenate([none, *left]), "b": np.concatenate([none, *right])})


def _links_in_groups(texts: DataFrame, groups: DataFrame, k: int, least: tuple[int, int]
                     ) -> DataFrame:
    """True links that join what is connected inside the candidate groups (node, component)."""
    def decide(table: pa.Table) -> pa.Table:
        return _decide(table, k, least)

    # A repeated id can also hold a text without words, which links with nothing.
    texts = texts.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    sizes = groups.groupBy("component").agg(
        F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    members = texts.join(groups, texts["id"] == groups["node"]).join(sizes, "component")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # Each block of a large group also holds the group's first document, which joins most of it.
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = members.select(
        F.col("component").alias("group"), "id", "text", "blocks",
        F.explode(F.when(F.col("id") == F.col("component"), every).otherwise(F.array(own)))
        .alias("block"))
    packs = F.pmod(F.xxhash64("group"), F.lit(1 << 20))
    count = groups.count() // 200 + 1
    packed = F.when(F.col("blocks") == 1, F.pmod(packs, F.lit(count))).otherwise(F.col("group"))
    links = cut_lineage(blocks.groupBy(packed, F.col("blocks") > 1, "block")
                        .applyInArrow(decide, "a long, b long"))
    large = sizes.filter("blocks > 1")
    if large.isEmpty():
        return links

    # In large groups, the documents outside the largest part so far meet every block.
    found = components(links)
    parts = (groups.join(large, "component")
             .join(found.select("node", F.col("component").alias("part")), "node", "left")
             .withColumn("part", F.coalesce("part", "node")))
    main = (parts.groupBy("component", "part").count().groupBy("component")
            .agg(F.max_by("part", F.struct("count", "part")).alias("main"), F.sum("count").alias("n"),
                 F.max("count").alias("most")))
    parts = cut_lineage(parts.join(main, "component").filter("n > most").withColumn(
        "chunks", F.ceil((F.col("n") - F.col("most")) / BLOCK_DOCS).cast("int")))
    outside = F.col("part") != F.col("main")
    chunks = F.sequence(F.lit(0), F.col("chunks") - 1)
    rows = texts.join(parts, texts["id"] == parts["node"])
    met = rows.select(F.col("component").alias("group"), "id", "text", own.alias("block"),
                      F.explode(chunks).alias("chunk")).union(
        rows.filter(outside).select(
            "component", "id", "text", F.explode(every),
            F.pmod(F.xxhash64("id", F.lit(1)), F.col("chunks")).cast("int")))
    return links.union(met.distinct().groupBy("group", "block", "chunk")
                       .applyInArrow(decide, "a long, b long"))


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                   least: tuple[int, int] = (80, 100)) -> DataFrame:
    """One row per document id: n_shingles (the size of its set) and component_id (the smallest id
    reachable by links, itself included).

    Words are what stands between blanks and line ends, lower-cased in A-Z. A document's set holds
    its distinct runs of ``words`` words; with fewer words, the whole sequence. Two documents link
    when their sets share at least least[0] / least[1] of their union. A null or empty text, or
    one of blanks, has no shingles and links with nothing. Rows that repeat an id count as one
    document that links where any of them does, with the largest set's size. An empty table gives
    an empty result; other columns are not read.

    Equal sets count once, however many documents hold them, and no group meets whole in one
    task: large ones are decided in blocks.
    """
    texts = in_small_batches(docs).select(F.col(id_col).cast("long").alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rank, frequent = _class_order(texts, words)
    sets = cut_lineage(texts.mapInArrow(
        partial(_sets, k=words, least=least, rank=rank, frequent=frequent),
        "id long, size long, sum_a long, sum_b long, keys array<long>, sketch binary"))
    full = sets.filter("size > 0")
    equal = full.groupBy("sum_a", "sum_b", "size").agg(F.min("id").alias("first"))
    copies = (full.select("id", "sum_a", "sum_b", "size").join(equal, ["sum_a", "sum_b", "size"])
              .filter("id != first").select("id", "first"))
    single = full.join(equal.select("first"), F.col("id") == F.col("first"), "left_semi")

    index = single.select("id", F.explode("keys").alias("key"))
    met = index.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("low")).filter("n > 1")
    met = cut_lineage(index.join(met, "key"))
    packs = met.count() // 50_000 + 1

    def near(table: pa.Table) -> pa.Table:
        return _near(table, least)

    sketched = (met.filter(F.col("n") <= SKETCHED).select("key", "id")
                .join(full.select("id", "size", "sketch"), "id")
                .groupBy(F.pmod("key", F.lit(packs))).applyInArrow(near, "a long, b long"))
    crowded = met.filter((F.col("n") > SKETCHED) & (F.col("id") != F.col("low"))).select("id", "low")
    groups = cut_lineage(components(sketched.union(crowded)))
    links = _links_in_groups(texts, groups, words, least)
    found = components(links.union(copies))
    return (sets.groupBy("id").agg(F.max("size").alias("n_shingles"))
            .join(found, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component", "id").alias("component_id")))
