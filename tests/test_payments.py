"""Payments counted once: made-up requests, sent again and landing late, against a plain count."""

import json
import random
import tempfile
from datetime import datetime, timedelta, timezone

from riskloom.plans.streams import stream_payments_once, stream_score_requests
from riskloom.session import run_dir
from riskloom.sources import requests as rq
from riskloom.sources.tables import requests

SCHEMA = "request_seq long, received_at timestamp, source string, body string"
START = datetime(2026, 3, 5, 12, tzinfo=timezone.utc)


def body(amount):
    """A made-up transfer as a client sends it."""
    return json.dumps({"step": 100, "type": "TRANSFER", "amount": amount, "nameOrig": "C1", "nameDest": "C2",
                       "oldbalanceOrg": amount, "newbalanceOrig": 0, "oldbalanceDest": 0, "newbalanceDest": 0})


def plain_payments(rows):
    found, last = [], {}
    for r in sorted({r[0]: r for r in rows}.values(), key=lambda r: (r[1], r[0])):
        payment = last.get(r[2:])
        if payment and r[1] - payment["last"] < timedelta(seconds=60):
            payment["attempts"] += 1
        else:
            payment = last[r[2:]] = {"request_seq": r[0], "attempts": 1}
            found.append(payment)
        payment["last"] = r[1]
    return sorted((p["request_seq"], p["attempts"]) for p in found)


def test_any_order_of_arrival_gives_the_plain_count(spark):
    rng = random.Random(3)
    bodies = [body(500.0), body(500.0) + " ", body(250000.0)]
    rows = [(i, START + timedelta(seconds=rng.choice([0, 30, 59, 60, 61, 119]) + 60 * rng.randint(0, 90)),
             rng.choice(["web", "pos_gateway"]), rng.choice(bodies)) for i in range(150)]
    # Two series 100 seconds apart, which a request that lands last joins into one.
    rows += [(200, START - timedelta(seconds=200), "web", bodies[0]), (201, START - timedelta(seconds=100), "web", bodies[0])]
    late = [(202, START - timedelta(seconds=150), "web", bodies[0])]
    want = plain_payments(rows + late)
    assert (200, 3) in want or any(seq == 200 and n > 3 for seq, n in want)
    landing, out = tempfile.mkdtemp(prefix="run-", dir="/tmp"), run_dir(spark, "test-payments")
    rng.shuffle(rows)
    broken = [(300, START, "web", "{"), (301, START, "web", None)]
    for part in (rows[:60] + broken, rows[60:], rows[:30], late):
        spark.createDataFrame(part, SCHEMA).write.mode("append").parquet(f"{landing}/transfer_requests.parquet")
        got = stream_payments_once(spark, landing, out).collect()
    assert sorted((r.request_seq, r.attempts) for r in got) == want
    again = stream_payments_once(spark, landing, out).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_attempts_add_up_and_scores_are_the_streams(spark, medium):
    got = stream_payments_once(spark, medium).collect()
    accepted = rq.record_contract(requests(spark, medium)).filter("accepted").count()
    assert sum(r.attempts for r in got) == accepted > len(got) > 0
    scored = {r.request_seq: r for r in stream_score_requests(spark, medium).collect()}
    for r in got:
        s = scored[r.request_seq]
        assert tuple(r)[3:] == (s.fraud_probability, s.risk_level, s.decision)
        assert r.received_at == s.received_at
