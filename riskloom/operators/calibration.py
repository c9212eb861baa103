"""Scores turned into true rates by isotonic regression.

Neighbouring scores whose rates fall are pooled until none do. Pools made within ranges of scores stay
pools in the whole, so each range is pooled by a task of its own first, and only the few pools that
remain meet again.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ranking import BUCKET_COL, default_buckets, range_buckets
from riskloom.session import cut_lineage


def pools(rows: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """The pool of each entry, numbered by its first one, so that rates never fall."""
    first, total, share = [], [], []
    for i, (n, k) in enumerate(zip(rows.tolist(), hits.tolist())):
        first.append(i)
        total.append(n)
        share.append(k)
        while len(first) > 1 and share[-2] * total[-1] >= share[-1] * total[-2]:
            first.pop()
            n, k = total.pop(), share.pop()
            total[-1] += n
            share[-1] += k
    return np.repeat(first, np.diff(np.append(first, len(rows)))) if first else np.empty(0, np.int64)


def _pooled(table: pa.Table) -> pa.Table:
    """Each score with the first score of its pool."""
    table = table.sort_by("score")
    first = pools(table["rows"].to_numpy(), table["hits"].to_numpy())
    return table.append_column("pool", table["score"].combine_chunks().take(pa.array(first, pa.int64())))


def calibrate(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``counts`` (the groups, score, rows, hits) with ``rate``: for each group, the function of score
    that never falls and has the least sum of squared differences to the single outcomes."""
    schema = ", ".join(f"`{c}` {counts.schema[c].dataType.simpleString()}" for c in groups)
    schema += ", score double, rows long, hits long"
    counts = counts.select(*groups, F.col("score").cast("double").alias("score"), "rows", "hits")
    ranged = range_buckets(cut_lineage(counts), "score", default_buckets(counts))
    near = cut_lineage(ranged.groupBy(*groups, BUCKET_COL).applyInArrow(
        lambda table: _pooled(table.drop([BUCKET_COL])), f"{schema}, pool double"))
    parts = near.groupBy(*groups, F.col("pool").alias("score")).agg(
        F.sum("rows").alias("rows"), F.sum("hits").alias("hits"))
    whole = parts.groupBy(*groups).applyInArrow(_pooled, f"{schema}, pool double")
    rates = whole.groupBy(*groups, "pool").agg((F.sum("hits") / F.sum("rows")).alias("rate"))
    found = whole.select(*groups, F.col("score").alias("part"), "pool").join(rates, [*groups, "pool"]).select(
        *groups, F.col("part").alias("pool"), "rate")
    return near.join(found, [*groups, "pool"]).drop("pool")
