"""Which rows belong together because they share a key, directly or through other rows.

Rows and keys are joined into stars again and again: each node is linked with the smallest node that
it knows of, which about halves the distances in each round. So a chain of thousands of rows is one
group after few rounds, and no group has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import cut_lineage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Each node's neighbours linked with the smallest node among them and itself: the larger
    neighbours if ``large``, else the smaller ones and the node."""
    ends = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))) \
        if large else edges
    ends = ends.toDF("node", "next")
    least = ends.groupBy("node").agg(F.least(F.col("node"), F.min("next")).alias("low"))
    met = ends.join(least, "node")
    if large:
        linked = met.filter("next > node").select(F.col("next").alias("high"), "low")
    else:
        linked = met.select(F.col("next").alias("high"), "low").union(least.select("node", "low"))
    return linked.filter("high > low").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, group) for each node of ``links``, whose first two columns hold integers; the group is its
    smallest node. Links with a null side, or from a node to itself, say nothing."""
    one, other = (F.col(c) for c in links.columns[:2])
    edges = cut_lineage(links.filter(one != other).select(
        F.greatest(one, other).alias("high"), F.least(one, other).alias("low")).distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            break
        before, edges = state, cut_lineage(_star(_star(edges, True), False))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("group")).union(
        edges.select("low", "low").distinct())


def groups_by_shared_keys(rows: DataFrame, id_col: str, keys: list[str]) -> DataFrame:
    """(id, group) for every row: the smallest id among all rows connected by equal values in any of
    ``keys``, whichever column holds them. Null and empty values connect nothing."""
    held = rows.select(F.col(id_col).alias("id"), F.explode(F.array(*keys)).alias("key")).filter("key != ''")
    # A key is named by its first row, so its other rows link with that one only.
    first = held.groupBy("key").agg(F.min("id").alias("first"))
    found = connected(held.join(first, "key").select("id", "first"))
    return rows.select(F.col(id_col).alias("id")).join(found, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_col), F.coalesce("group", "id").alias("group"))
