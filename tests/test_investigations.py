"""Fraud cases and score explanations, against plain versions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskloom.operators.components import groups_by_shared_keys
from riskloom.plans.investigations import explain_model_scores, fraud_cases
from riskloom.sources.tables import ledger


def test_a_long_chain_is_one_group(spark):
    n = 10_000
    ids = list(range(1, n + 1))
    random.Random(1).shuffle(ids)
    rows = [(i, f"a{at}", f"a{at + 1}") for at, i in enumerate(ids)]
    rows += [(n + 1, None, ""), (n + 2, "", "x"), (n + 3, "x", "x"), (n + 4, "y", None), (n + 5, "A1", "a1 ")]
    got = dict(groups_by_shared_keys(spark.createDataFrame(rows, "seq long, a string, b string"), "seq",
                                     ["a", "b"]).collect())
    assert {got[i] for i in ids} == {1}
    assert [got[n + i] for i in range(1, 6)] == [n + 1, n + 2, n + 2, n + 4, n + 5]


@pytest.mark.parametrize("tables", ["small", "odd", "medium"])
def test_cases_equal_a_plain_search(spark, request, tables):
    root = request.getfixturevalue(tables)
    frauds = ledger(spark, root).filter("isFraud = 1").collect()
    case = {r.seq: r.seq for r in frauds}
    names = {r.seq: {x for x in (r.nameOrig, r.nameDest) if x} for r in frauds}
    changed = True
    while changed:
        changed = False
        low = {}
        for seq in case:
            for name in names[seq]:
                low[name] = min(low.get(name, case[seq]), case[seq])
        for seq in case:
            new = min([case[seq], *(low[name] for name in names[seq])])
            changed, case[seq] = changed or new != case[seq], new
    want = {}
    for r in frauds:
        want.setdefault(case[r.seq], []).append(r)
    got = {r.case_id: r for r in fraud_cases(spark, root).collect()}
    assert set(got) == set(want)
    for i, rows in want.items():
        assert got[i].frauds == len(rows)
        assert got[i].accounts == len(set().union(*(names[r.seq] for r in rows)))
        assert got[i].total_amount == pytest.approx(sum(r.amount for r in rows if r.amount is not None
                                                        and r.amount == r.amount))
        assert (got[i].first_step, got[i].last_step) == (min(r.step for r in rows), max(r.step for r in rows))


def known_score(nodes, at, row, known):
    node = nodes[at]
    if node.leftChild < 0:
        return node.prediction
    left, right = node.leftChild, node.rightChild
    if node.split.featureIndex in known:
        goes_left = row[node.split.featureIndex] <= node.split.leftCategoriesOrThreshold[0]
        return known_score(nodes, left if goes_left else right, row, known)
    return sum(nodes[c].rawCount / node.rawCount * known_score(nodes, c, row, known) for c in (left, right))


def test_every_transfer_is_explained(spark, small):
    rows = explain_model_scores(spark, small)
    assert rows.count() == ledger(spark, small, ["seq"]).count()
    off = F.abs(F.col("raw_score") - F.col("base_value") - F.aggregate("contributions", F.lit(0.0), lambda a, b: a + b))
    worst = rows.agg(F.max(off), F.count_distinct("base_value"), F.min(F.size("top_features"))).first()
    assert worst[0] < 1e-6 and worst[1] == 1 and worst[2] == 5
