"""One bad input, made up for the tests, must neither stop a job nor pass for a good one."""

import json

from riskloom.functions.row_features import serving_features
from riskloom.operators.quality import narrow_types, validation_report
from riskloom.sources import requests as rq
from riskloom.sources.tables import ledger

GOOD = {"step": 5, "type": "TRANSFER", "amount": 10.0, "nameOrig": "C1", "oldbalanceOrg": 10.0,
        "newbalanceOrig": 0.0, "nameDest": "C2", "oldbalanceDest": 0.0, "newbalanceDest": 10.0}


def bodies(spark, *texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "request_seq long, body string")


def test_only_decimal_numbers_and_whole_objects_pass(spark):
    good = json.dumps(GOOD)
    rows = rq.record_contract(bodies(
        spark, good, good + " x", json.dumps({**GOOD, "amount": "Infinity"}), good + " \n")).collect()
    assert {r.request_seq: r.violations for r in rows} == {0: [], 1: ["body"], 2: ["amount"], 3: []}


def test_a_huge_step_has_features(spark):
    body = bodies(spark, json.dumps({**GOOD, "step": 1e30}), json.dumps(GOOD))
    made = rq.coerce_defaults(body)
    features = serving_features(0.0, 1.0)
    rows = made.select("request_seq", *[c.alias(n) for n, c in features.items()]).collect()
    assert len(rows) == 2 and all(0 <= r.hour < 24 for r in rows)


def test_an_empty_ledger_has_a_report(spark, small):
    empty = ledger(spark, small).filter("seq is null")
    assert validation_report(empty).count() == 0
    types = {r.column: r.to_type for r in narrow_types(empty).collect()}
    assert types["type"] == "string"
