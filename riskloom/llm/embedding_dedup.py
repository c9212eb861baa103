"""Find near-duplicate vectors by sorted projection passes.

Each pass gives every vector a key of concatenated random hashes (the sides of random planes on
which it lies) and sorts the vectors of a label by it. Close vectors agree on most planes, so they
tend to stand near each other; each vector is compared with a bounded window of neighbours, and
links found in any pass are united into components. Vectors linked to each other share a
component, so the number of links of each vector is then counted inside its component, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import components
from riskloom.session import cut_lineage

#: Vectors in one block of a component, and in one task of a sorted pass.
BLOCK_ROWS, TASK_ROWS = 1024, 8192
#: Share of the links near the threshold that all passes together may miss.
MISSED = 0.001


def passes_needed(rows: int, window: int) -> int:
    """Passes that find nearly all links among ``rows`` vectors of one label.

    The more vectors share a window's worth of key bits, the more bits a pair must agree on to meet,
    so the chance of one pass falls as a power of the rows. The power fits pairs of cosine 0.98
    among vectors with a mean cosine of 0.7; vectors spread more evenly meet more often."""
    if rows <= window:
        return 1
    return math.ceil(math.log(MISSED) / math.log1p(-(rows / window) ** -0.156))


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1) if len(column) else np.empty((0, 1))
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _keys(batches: Iterator[pa.RecordBatch], passes: int, seed: int) -> Iterator[pa.RecordBatch]:
    """One row for each vector and pass, with the pass's sort key."""
    for batch in batches:
        lengths = np.array([len(v) for v in batch.column(2)])
        for dim in np.unique(lengths):
            part = batch.filter(pa.array(lengths == dim))
            rows = _matrix(part.column(2))
            for p in range(passes):
                planes = np.random.default_rng([seed, dim, p]).standard_normal((dim, 63))
                keys = (rows @ planes > 0) @ (np.int64(1) << np.arange(62, -1, -1, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(part.num_rows, p, np.int32)), part.column(1),
                     pa.array(np.full(part.num_rows, dim, np.int32)), pa.array(keys),
                     part.column(0), part.column(2)],
                    ["turn", "label", "dim", "key", "id", "vector"])


def _lowest(near: np.ndarray) -> np.ndarray:
    """For each row of a small symmetric link matrix the lowest row reachable from it."""
    low = np.arange(len(near))
    while True:
        now = np.where(near, low, len(near)).min(axis=1, initial=len(near))
        now = np.minimum(now, low)
        now = now[now]
        if (now == low).all():
            return low
        low = now


def _windows(batches: Iterator[pa.RecordBatch], window: int, least: float
             ) -> Iterator[pa.RecordBatch]:
    """Links that join all vectors connected within a window of the sorted order."""
    tail = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if tail is not None:
            table = pa.concat_tables([tail, table])
        group = np.stack([table[c].to_numpy() for c in ("turn", "label", "dim")], axis=1)
        ids = table["id"].to_numpy()
        cuts = np.flatnonzero((group[1:] != group[:-1]).any(axis=1)) + 1
        left, right = [], []
        for start, stop in zip([0, *cuts], [*cuts, len(ids)]):
            for at in range(start, stop, window):
                end = min(at + 2 * window, stop)
                rows = _matrix(table["vector"].slice(at, end - at).combine_chunks())
                low = _lowest(rows @ rows.T >= least)
                joined = np.flatnonzero(low != np.arange(len(low)))
                left.append(ids[at + joined])
                right.append(ids[at + low[joined]])
        tail = table.slice(max(0, len(ids) - window))
        if left:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(left), pa.int64()),
                 pa.array(np.concatenate(right), pa.int64())], ["a", "b"])


def _count_links(table: pa.Table, least: float) -> pa.Table:
    """Links of each vector with those of its component in the block pair."""
    comp, side = table["component"].to_numpy(), table["side"].to_numpy()
    order = np.argsort(comp, kind="stable")
    table, comp, side = table.take(pa.array(order)), comp[order], side[order]
    cuts = np.flatnonzero(comp[1:] != comp[:-1]) + 1
    ids, links = table["id"].to_numpy(), np.zeros(len(comp), np.int64)
    for start, stop in zip([0, *cuts], [*cuts, len(comp)]):
        rows = _matrix(table["vector"].slice(start, stop - start).combine_chunks())
        own = side[start:stop]
        if (own == 0).all():
            near = rows @ rows.T >= least
            np.fill_diagonal(near, False)
            links[start:stop] = near.sum(axis=1)
        else:
            near = rows[own == 1] @ rows[own == 2].T >= least
            links[start:stop][own == 1] = near.sum(axis=1)
            links[start:stop][own == 2] = near.sum(axis=0)
    return pa.table({"id": pa.array(ids, pa.int64()), "links": links})


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", least: float = 0.98, passes: int = 8,
                 window: int = 64, seed: int = 5) -> DataFrame:
    """One row per vector id: n_links (other vectors linked with it), component_id (the smallest
    id reachable by links, itself included) and kept (whether it is that smallest one).

    Vectors link when their labels are equal and not null, their lengths are equal, and their
    cosine is ``least`` or more. A null, empty or zero vector, or one with a null, infinite or
    undefined component, links with nothing; neither does any vector of an empty table. Rows
    that repeat an id count once. Other columns are not read.

    There are at least ``passes`` passes, and more as the largest label grows, so that links that
    stand alone are found as surely among many vectors as among few. Groups of close vectors are
    found whole, as their members stand side by side. A component of any size is counted in pairs
    of blocks, never in one task.
    """
    v = F.col(vector_col)
    fine = (F.col(label_col).isNotNull() & (F.size(v) > 0)
            & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(v, lambda x: x != 0))
    ids = vectors.select(F.col(id_col).alias("id")).distinct()
    good = (vectors.filter(fine).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                                        v.cast("array<double>").alias("vector"))
            .dropDuplicates(["id"]))
    total, largest = (vectors.filter(F.col(label_col).isNotNull()).groupBy(label_col).count()
                      .agg(F.sum("count"), F.max("count")).first())
    passes = max(passes, passes_needed(largest or 0, window))
    tasks = 1 + passes * (total or 0) // TASK_ROWS
    spread = (good.withColumn("label", F.xxhash64("label"))
              .mapInArrow(lambda b: _keys(b, passes, seed),
                          "turn int, label long, dim int, key long, id long, vector array<double>"))
    ordered = (spread.repartitionByRange(tasks, "turn", "label", "dim", "key", "id")
               .sortWithinPartitions("turn", "label", "dim", "key", "id"))
    groups = components(ordered.mapInArrow(lambda b: _windows(b, window, least), "a long, b long"))

    groups = cut_lineage(groups)
    sizes = groups.groupBy("component").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    members = (good.join(groups, good["id"] == groups["node"]).join(sizes, "component")
               .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = (members.select("component", "blocks", "block", "id", "vector", other.alias("other"))
             .select("component", "id", "vector",
                     F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     F.when(F.col("block") == F.col("other"), 0)
                     .when(F.col("block") < F.col("other"), 1).otherwise(2).alias("side"),
                     # Small components share a task; a large one has a task for each block pair.
                     F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks)))
                     .otherwise(F.col("component")).alias("pack"), "blocks"))
    counts = (pairs.groupBy("pack", (F.col("blocks") > 1).alias("large"), "i", "j")
              .applyInArrow(lambda t: _count_links(t, least), "id long, links long")
              .groupBy("id").agg(F.sum("links").alias("links")))
    return (ids.join(groups, ids["id"] == groups["node"], "left").join(counts, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"),
                    F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept")))
