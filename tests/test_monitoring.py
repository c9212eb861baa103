"""Monitoring reports against their reference SQL and plain versions."""

import random

import numpy as np
import pytest

from riskloom.operators.calibration import calibrate
from riskloom.operators.drift import drift


def test_calibrated_rates_equal_their_definition(spark):
    rng = random.Random(8)
    rows = [(v, s / 40, n := rng.randrange(1, 9), rng.randrange(n + 1) if rng.random() < 0.3 + s / 60 else 0)
            for v in ("a", "b") for s in range(40)] + [("c", 0.5, 4, 1)]
    got = {(r.v, r.score): r.rate for r in calibrate(
        spark.createDataFrame(rows, "v string, score double, rows long, hits long"), ["v"]).collect()}
    assert len(got) == len(rows)
    for version in "abc":
        own = sorted(r[1:] for r in rows if r[0] == version)
        n, k = (np.append(0, np.cumsum([r[i] for r in own])) for i in (1, 2))
        for p, (score, *_) in enumerate(own):
            want = max(min((k[b + 1] - k[a]) / (n[b + 1] - n[a]) for b in range(p, len(own)))
                       for a in range(p + 1))
            assert got[version, score] == pytest.approx(want)


def test_drift_of_small_tables(spark):
    rows = [(1, 1.0, "a"), (1, 2.0, "a"), (1, None, "b"), (2, 1.0, "a"), (2, 2.0, "b"), (3, 9.0, None),
            (3, float("nan"), None)]
    got = {(r.period, r.feature): (r.rows, r.missing_share, r.drift) for r in drift(
        spark.createDataFrame(rows, "week int, x double, kind string"), "week", ["x"], ["kind"]).collect()}
    assert got == {(2, "x"): (2, 0.0, 0.0), (2, "kind"): (2, 0.0, pytest.approx(1 / 6)),
                   (3, "x"): (2, 0.5, 1.0), (3, "kind"): (2, 1.0, None)}
