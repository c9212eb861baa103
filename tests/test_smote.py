"""SMOTE: exact nearest neighbours against brute force, and the balanced output."""

import math
import random

import pytest
from pyspark.sql import functions as F
from riskloom.operators.smote import (
    SMOTE_FEATURES, _near_pairs, nearest_neighbours, possible_neighbours, smote,
)
from riskloom.plans.training import smote_oversample, smote_oversample_exact_check


def _rows(n_fraud, n_ok, seed=11):
    rng = random.Random(seed)
    rows = []
    for i in range(n_fraud + n_ok):
        y = 1 if i < n_fraud else 0
        step = float(rng.randint(1, 744))
        amount = rng.choice([rng.uniform(0, 1e6), 1000.0, 1000.0])
        rows.append((i, y, step, amount, rng.uniform(0, 5e5), 0.0, rng.uniform(0, 1e6), None))
    rows.append((999, 1, None, float("nan"), 0.0, 0.0, 0.0, 0.0))
    return rows


SCHEMA = ("seq long, isFraud int, step double, amount double, oldbalanceOrg double, "
          "newbalanceOrig double, oldbalanceDest double, newbalanceDest double")


def _clean(r):
    return [0.0 if (v is None or v != v) else v for v in r[2:]]


def test_neighbours_are_exact(spark):
    rows = _rows(120, 0)
    df = spark.createDataFrame(rows, SCHEMA).transform(
        lambda d: d.withColumns({c: F.coalesce(F.nanvl(c, F.lit(None)), F.lit(0.0)) for c in SMOTE_FEATURES}))
    got = {r.seq: [n.id for n in r.neighbours] for r in nearest_neighbours(df).collect()}
    pts = {r[0]: _clean(r) for r in rows}
    for i, x in pts.items():
        dists = sorted((math.dist(x, y), j) for j, y in pts.items() if j != i)
        fifth = dists[4][0]
        assert len(got[i]) == 5
        for j in got[i]:
            assert math.dist(x, pts[j]) <= fifth + 1e-6


def test_output_is_balanced_and_interpolated(spark):
    rows = _rows(30, 400)
    df = spark.createDataFrame(rows, SCHEMA)
    out = smote(df, keep_sources=True)
    real = out.filter(~F.col("synthetic")).count()
    assert real == len(rows)
    counts = {r.isFraud: r["count"] for r in out.groupBy("isFraud").count().collect()}
    assert counts[0] == counts[1]
    pts = {r[0]: _clean(r) for r in rows}
    fraud = {i: p for i, p in pts.items() if rows[[r[0] for r in rows].index(i)][1] == 1}
    for s in out.filter("synthetic").collect():
        assert s.seq is None and s.isFraud == 1 and 0.0 <= s.u <= 1.0
        x, y = fraud[s.src_id], fraud[s.nb_id]
        dists = sorted(math.dist(x, z) for j, z in fraud.items() if j != s.src_id)
        assert math.dist(x, y) <= dists[4] + 1e-6
        for c, xv, yv in zip(SMOTE_FEATURES, x, y):
            assert s[c] == pytest.approx(xv + s.u * (yv - xv), rel=1e-9, abs=1e-6)


def test_too_few_fraud_rows_returns_input(spark):
    df = spark.createDataFrame(_rows(0, 20)[:-1] + [(5000, 1, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0)], SCHEMA)
    assert smote(df).filter("synthetic").count() == 0


def test_outliers_beside_equal_rows(spark):
    same = (1, 5.0, 1000.0, 1000.0, 0.0, 0.0, 0.0)
    far = [(100 + i, 1, 5.0, 3e9 * (i + 1), 1e3, 0.0, 0.0, 0.0) for i in range(3)]
    rows = [(i, *same) for i in range(20)] + far + [(200 + i, 0, *same[1:]) for i in range(60)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {r.seq: r.neighbours for r in nearest_neighbours(frame.filter("isFraud = 1")).collect()}
    assert all(len(found[i]) == 5 and found[i][-1].distance == 0 for i in range(20))
    assert {n.id for n in found[102][:2]} == {100, 101} and len(found[102]) == 5
    out = smote(frame)
    assert out.filter("isFraud = 1").count() == out.filter("isFraud = 0").count() == 60


def test_possible_neighbours_hold_all_ties(spark):
    # Rows on a grid have many neighbours at equal distances, and some rows are equal.
    points = {i: (float(i % 5), float(i // 5 % 4), 0.0, 0.0, 0.0, 0.0) for i in range(45)}
    frame = spark.createDataFrame([(i, 1, *p) for i, p in points.items()], SCHEMA)
    for r in possible_neighbours(frame).collect():
        others = sorted((math.dist(points[r.seq], p), i) for i, p in points.items() if i != r.seq)
        fifth = others[4][0]
        assert r.nearer == sorted(i for d, i in others if d < fifth - 1e-9)
        assert r.tied == sorted(i for d, i in others if abs(d - fifth) <= 1e-9)
    alone = possible_neighbours(frame.filter("seq = 3")).collect()
    assert [tuple(r) for r in alone] == [(3, [], [])]


def test_oversampling_uses_possible_neighbours_only(spark, medium):
    rows = smote_oversample_exact_check(spark, medium).collect()
    assert len(rows) > 20 and sum(r.synthetic_rows for r in rows) > 1000
    for r in rows:
        used = set(r.used)
        assert used <= set(r.nearer) | set(r.tied)
        assert len(used - set(r.nearer)) <= 5 - len(r.nearer) <= len(r.tied)


def test_neighbours_are_found_across_cells(spark):
    rng = random.Random(5)
    points = {i: tuple(rng.choice([rng.uniform(0, 100), 7.0]) for _ in range(6)) for i in range(150)}
    points |= {150 + i: (7.0,) * 6 for i in range(20)} | {170: (1e7, 0.0, 0.0, 0.0, 0.0, 0.0)}
    frame = spark.createDataFrame([(i, 1, *p) for i, p in points.items()], SCHEMA)
    nearest = {r.seq: r.neighbours for r in nearest_neighbours(frame, cell_rows=16).collect()}
    for r in possible_neighbours(frame, cell_rows=16).collect():
        others = sorted((math.dist(points[r.seq], p), i) for i, p in points.items() if i != r.seq)
        assert [n.distance for n in nearest[r.seq]] == pytest.approx([d for d, _ in others[:5]])
        fifth = others[4][0]
        assert r.nearer == sorted(i for d, i in others if d < fifth * (1 - 1e-9))
        assert r.tied == sorted(i for d, i in others if abs(d - fifth) <= 1e-9 * fifth)


def test_pairs_beyond_the_nearest_are_not_kept(spark):
    # All rows are equal along the main direction, so a projection alone rules out no pair.
    rng = random.Random(6)
    rows = [(i, 1, 5.0, 1e6 * (i % 2), *(rng.uniform(0, 9) for _ in range(4))) for i in range(400)]
    frame = spark.createDataFrame(rows, SCHEMA)
    pairs = _near_pairs(frame, "seq", list(SMOTE_FEATURES), 5, True, 100)
    assert pairs.count() <= 400 * 5 * 4
