"""Why a model gave a score: exact Shapley values of its inputs, over all trees.

A leaf counts when every condition on its path holds. While a feature is unknown, its conditions hold
with the share of training rows that took those branches. So a leaf's part in the Shapley values
depends only on which of its few features meet their conditions, and all such cases are worked out
once for each leaf. Scoring a row then means looking up one case a leaf, for whole Arrow batches at
once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOP = 5


@dataclass
class Leaf:
    """The conditions on a leaf's path by feature, and its share of the score in each case.

    ``tests`` holds, for each feature, (threshold or left categories, is left) pairs. Bit j of a case
    says that feature j meets its conditions; ``parts`` has a row for each case."""

    features: list[int]
    tests: list[list[tuple[float | list[float], bool]]]
    parts: np.ndarray
    expected: float
    value: float


def shapley_parts(value: float, shares: list[float]) -> np.ndarray:
    """For each case of met conditions, the Shapley values of a leaf's features in the game in which
    the leaf gives ``value`` times the shares of all features that are still unknown."""
    d = len(shares)
    met = (np.arange(1 << d)[:, None] >> np.arange(d)) & 1
    parts = np.zeros((1 << d, d))
    for j in range(d):
        # How much all sets of k known other features leave of the value, by k.
        left = np.zeros((1 << d, d))
        left[:, 0] = 1
        for other in (i for i in range(d) if i != j):
            known = left * met[:, other, None]
            left *= shares[other]
            left[:, 1:] += known[:, :-1]
        weights = np.array([1 / (d * comb(d - 1, k)) for k in range(d)])
        parts[:, j] = value * (met[:, j] - shares[j]) * (left @ weights)
    return parts


def tree_leaves(nodes: dict[int, object], weight: float) -> list[Leaf]:
    """The leaves of one tree, given its stored nodes by id; their values are times ``weight``."""
    leaves = []

    def walk(at: int, path: dict[int, tuple[list, float]]) -> None:
        node = nodes[at]
        if node.leftChild < 0:
            features, value = list(path), weight * node.prediction
            shares = [path[f][1] for f in features]
            leaves.append(Leaf(features, [path[f][0] for f in features], shapley_parts(value, shares),
                               value * float(np.prod(shares)), value))
            return
        split, total = node.split, max(node.rawCount, 1)
        test = (split.leftCategoriesOrThreshold[0] if split.numCategories < 0
                else list(split.leftCategoriesOrThreshold))
        for child, is_left in ((node.leftChild, True), (node.rightChild, False)):
            tests, share = path.get(split.featureIndex, ([], 1.0))
            walk(child, path | {split.featureIndex: (
                tests + [(test, is_left)], share * nodes[child].rawCount / total)})

    walk(0, {})
    return leaves


def model_leaves(spark: SparkSession, path: str, weights: list[float]) -> list[Leaf]:
    """The leaves of a boosted-tree model in a saved pipeline. Their number is bounded by the model's
    settings, not by data."""
    rows = spark.read.parquet(f"{path}/stages/*GBT*/data").collect()
    trees: dict[int, dict] = {}
    for row in rows:
        trees.setdefault(row.treeID, {})[row.nodeData.id] = row.nodeData
    return [leaf for tree, weight in enumerate(weights) for leaf in tree_leaves(trees[tree], weight)]


def explain(leaves: list[Leaf], values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The raw score and the Shapley value of each feature, for each row of ``values``."""
    score, parts = np.zeros(len(values)), np.zeros(values.shape)
    met: dict[tuple, np.ndarray] = {}
    for leaf in leaves:
        case = np.zeros(len(values), np.int64)
        for j, (feature, tests) in enumerate(zip(leaf.features, leaf.tests)):
            holds = None
            for test, is_left in tests:
                key = feature, tuple(test) if isinstance(test, list) else test
                if key not in met:
                    met[key] = (np.isin(values[:, feature], test) if isinstance(test, list)
                                else values[:, feature] <= test)
                one = met[key] if is_left else ~met[key]
                holds = one if holds is None else holds & one
            case |= holds.astype(np.int64) << j
        score += np.where(case == (1 << len(leaf.features)) - 1, leaf.value, 0.0)
        if leaf.features:
            parts[:, leaf.features] += leaf.parts[case]
    return score, parts


def explain_scores(rows: DataFrame, id_col: str, features: list[str], leaves: list[Leaf]) -> DataFrame:
    """Each row's raw_score, base_value (the score when nothing is known), contributions (one Shapley
    value for each feature, in order) and top_features, the names of the five largest in absolute value,
    ties by name."""
    sent = rows.sparkSession.sparkContext.broadcast(leaves)
    base = float(sum(leaf.expected for leaf in leaves))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([batch.column(c).to_numpy() for c in features])
            score, parts = explain(sent.value, values)
            ends = np.arange(len(values) + 1, dtype=np.int32) * len(features)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array(score),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(parts.ravel()))],
                [id_col, "raw_score", "contributions"])

    kind = rows.schema[id_col].dataType.simpleString()
    named = F.arrays_zip(F.col("contributions").alias("value"),
                         F.array(*map(F.lit, features)).alias("name"))
    order = F.array_sort(F.transform(named, lambda x: F.struct((-F.abs(x["value"])).alias("size"), x["name"])))
    return (rows.select(id_col, *features)
            .mapInArrow(run, f"`{id_col}` {kind}, raw_score double, contributions array<double>")
            .select(id_col, "raw_score", F.lit(base).alias("base_value"), "contributions",
                    F.slice(order, 1, TOP)["name"].alias("top_features")))
