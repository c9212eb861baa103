"""Connected components of links that may be too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import cut_lineage


def _stars(edges: DataFrame, outward: bool) -> DataFrame:
    """Link the neighbours of each node with the smallest of them and the node itself: those
    larger than the node if ``outward``, else the node and those smaller."""
    sides = edges.select(F.col("a").alias("node"), F.col("b").alias("next"))
    if outward:
        sides = sides.union(edges.select("b", "a"))
    low = sides.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("low"))
    joined = sides.join(low, "node")
    if outward:
        stars = joined.filter("next > node").select(F.col("next").alias("a"), F.col("low").alias("b"))
    else:
        stars = (joined.select(F.col("next").alias("a"), F.col("low").alias("b"))
                 .union(low.select("node", "low")))
    return stars.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links``, which has two integer columns.

    The component is its smallest node. Links with a null side and from a node to itself say
    nothing and give no row. Every round links nodes with the smallest neighbour they know, which
    halves distances; each is written to the shared checkpoint folder, so a lost executor costs
    a read. A node with very many neighbours is split over tasks by adaptive execution.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = cut_lineage(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .filter((a != b)).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = now
        edges = cut_lineage(_stars(_stars(edges, True), False))
