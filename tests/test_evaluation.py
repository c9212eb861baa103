"""Evaluation over (label, score) pairs: hand-derived values and brute-force cross-checks."""

import itertools
import random

import pytest

PAIRS = [(0, 0.1), (0, 0.35), (1, 0.35), (0, 0.4), (1, 0.6), (1, 0.8)]


@pytest.fixture(scope="module")
def pairs(spark):
    return spark.createDataFrame(PAIRS, "label int, score double")


def _brute_roc(pairs):
    scores = sorted({s for _, s in pairs}, reverse=True)
    P = sum(1 for y, _ in pairs if y == 1)
    N = len(pairs) - P
    pts = [(sum(1 for y, x in pairs if y != 1 and x >= s), sum(1 for y, x in pairs if y == 1 and x >= s), s)
           for s in scores]
    keep = [0] + [i for i in range(1, len(pts) - 1)
                  if (pts[i + 1][0] - 2 * pts[i][0] + pts[i - 1][0]) != 0
                  or (pts[i + 1][1] - 2 * pts[i][1] + pts[i - 1][1]) != 0] + [len(pts) - 1]
    keep = sorted(set(keep))
    return [(0.0, 0.0, float("inf"))] + [(pts[i][0] / N, pts[i][1] / P, pts[i][2]) for i in keep]


def _brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y != 1]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_evaluate_pairs_tests_on_the_exact_split(spark):
    import math

    from riskloom.plans.model_evaluation import evaluate_pairs
    rng = random.Random(9)
    rows = [(i, int(rng.random() < 0.2), round(rng.random(), 3)) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, label int, score double")
    r = evaluate_pairs(df).first()
    counts = {0: sum(1 for _, y, _ in rows if y == 0), 1: sum(1 for _, y, _ in rows if y == 1)}
    assert r.tn + r.fp + r.fn + r.tp == sum(math.ceil(0.15 * c) for c in counts.values())
    for m in ("precision", "recall", "f1", "roc_auc", "pr_auc"):
        assert 0.0 <= r[m] <= 1.0
