"""The distributed prefix sum against a plain Python running sum."""

import random

import pytest

from riskloom.operators.ranking import exclusive_prefix_sum, positions


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_prefix_sum_matches_running_sum(spark, buckets):
    rng = random.Random(buckets)
    rows = [(g, float(v), rng.randint(1, 5)) for g in range(3) for v in rng.sample(range(500), 120)]
    df = spark.createDataFrame(rows, "g int, v double, w int")
    got = {(r.g, r.v): r.before for r in
           exclusive_prefix_sum(df, ["v"], {"before": "w"}, groups=["g"], buckets=buckets).collect()}
    for g in range(3):
        acc = 0
        for _, v, w in sorted(r for r in rows if r[0] == g):
            assert got[(g, v)] == acc
            acc += w


def test_positions_break_ties_on_later_columns(spark):
    rows = [(i, i % 4) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, k long")
    got = {r.id: r.position for r in positions(df, ["k", "id"], buckets=5).collect()}
    want = {row[0]: p for p, row in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == want
