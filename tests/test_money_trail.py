"""Stolen money: chains of transfers against a plain search, one transfer at a time."""

import random

import pytest
from pyspark.sql import functions as F

from riskloom.operators import money_trail as trails
from riskloom.operators.money_trail import money_trail
from riskloom.plans.investigations import follow_stolen_money
from riskloom.sources.tables import ledger

SCHEMA = "seq long, step int, type string, amount double, nameOrig string, nameDest string, isFraud int"


def plain_trail(rows):
    rows = [r for r in rows if r.amount is not None and r.amount > 0]
    ends = {r.seq: (r.nameDest, r.nameOrig) if r.type == "CASH_IN" else (r.nameOrig, r.nameDest) for r in rows}
    found = {r.seq: (0, r.seq) for r in rows if r.isFraud == 1}
    last = [r for r in rows if r.isFraud == 1]
    hops = 0
    while last:
        hops += 1
        new = {}
        for a in last:
            for b in rows:
                if (b.seq not in found and ends[a.seq][1] and ends[a.seq][1] == ends[b.seq][0]
                        and 0 <= b.step - a.step <= 24):
                    new[b.seq] = min(new.get(b.seq, (hops, found[a.seq][1])), (hops, found[a.seq][1]))
        found |= new
        last = [r for r in rows if r.seq in new]
    return sorted((seq, *where, ends[seq][1]) for seq, where in found.items())


def trail(frame):
    return sorted(tuple(r) for r in money_trail(frame).collect())


def test_random_ledger_equals_plain_search(spark):
    rng = random.Random(5)
    names = ["C1", "C2", "C3", "C4", "C5", "C6", "C7", "M1", "", None]
    rows = [(i, rng.randint(1, 90), rng.choice(["TRANSFER", "CASH_OUT", "CASH_IN", "cash_in", None]),
             rng.choice([5.0, 70.0, 900.0, 0.0, -3.0, None, float("nan")]), rng.choice(names), rng.choice(names),
             int(rng.random() < 0.04)) for i in range(160)]
    frame = spark.createDataFrame(rows, SCHEMA)
    want = plain_trail(frame.collect())
    assert max(r[1] for r in want) >= 3
    assert trail(frame) == want


def test_long_chain_and_later_rows(spark):
    chain = [(i, 1 + 24 * i, "TRANSFER", 10.0, f"C{i}", f"C{i + 1}", int(i == 0)) for i in range(12)]
    # C1 is paid at hour 1: what it sends at hour 25 is followed, at hour 26 no more, also to no one.
    chain += [(50, 26, "TRANSFER", 10.0, "C1", "C99", 0), (51, 25, "CASH_OUT", 10.0, "C1", None, 0)]
    frame = spark.createDataFrame(chain, SCHEMA)
    found = trail(frame)
    assert [(r[0], r[1]) for r in found] == [*((i, i) for i in range(12)), (51, 1)]
    assert trail(frame.filter("step < 100")) == [r for r in found if r[0] >= 50 or chain[r[0]][1] < 100]


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_ledger_equals_plain_search(spark, request, tables):
    root = request.getfixturevalue(tables)
    columns = ["step", "type", "amount", "nameOrig", "nameDest", "isFraud"]
    near = ledger(spark, root, columns)
    got = sorted(tuple(r) for r in follow_stolen_money(spark, root).collect())
    frauds = near.filter((F.col("isFraud") == 1) & (F.col("amount") > 0)).count()
    assert sum(r[1] == 0 for r in got) == frauds > 0
    if tables == "small":
        assert got == plain_trail(near.collect())


def test_many_arrivals_are_not_broadcast(spark, monkeypatch):
    chain = [(i, 1 + i, "TRANSFER", 10.0, f"C{i}", f"C{i + 1}", int(i == 0)) for i in range(4)]
    frame = spark.createDataFrame(chain, SCHEMA)
    monkeypatch.setattr(trails, "BROADCAST_ROWS", 10)
    found = money_trail(frame, rows_per_task=1)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.seq, r.hops) for r in found.collect()) == [(i, i) for i in range(4)]
