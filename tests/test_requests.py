"""Request contract, coercion and serving features on made-up request bodies."""

import json

import pytest

from riskloom.sources import requests as rq

GOOD = {"step": 5, "type": "TRANSFER", "amount": 1000.5, "nameOrig": "C1", "oldbalanceOrg": 2000.0,
        "newbalanceOrig": 999.5, "nameDest": "C2", "oldbalanceDest": 0.0, "newbalanceDest": 1000.5}


def body(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


# Bodies made up for the test, each with the violations it must produce.
CASES = [
    (body(), []),
    (body(amount="250.0", step="7"), []),
    (body(isFlaggedFraud=1, memo="café ☕", transaction_id="X1"), []),
    (None, ["body"]),
    ("", ["body"]),
    ('{"step": 5, "type": "TRA', ["body"]),
    ("[1, 2]", ["body"]),
    (body(step=None), ["step"]),
    (body(step=...), ["step"]),
    (body(step=2.5), ["step"]),
    (body(type="transfer"), ["type"]),
    (body(type="WIRE"), ["type"]),
    (body(amount="abc"), ["amount"]),
    (body(amount=0), ["amount"]),
    (body(amount=-3), ["amount"]),
    (body().replace('"amount": 1000.5', '"amount": NaN'), ["amount"]),
    (body(nameOrig=""), ["nameOrig"]),
    (body(nameDest=...), ["nameDest"]),
    (body(oldbalanceOrg=-1), ["oldbalanceOrg"]),
    (body(newbalanceDest=None), ["newbalanceDest"]),
    (body(isFlaggedFraud=2), ["isFlaggedFraud"]),
    (body(isFlaggedFraud=None), []),
    (body(step=None, amount="abc", nameOrig=""), ["step", "amount", "nameOrig"]),
]


@pytest.fixture(scope="module")
def checked(spark):
    rows = [(i, b) for i, (b, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "request_seq long, body string")
    return {r.request_seq: r for r in rq.record_contract(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_contract(checked, i):
    assert checked[i].violations == CASES[i][1]
    assert checked[i].accepted == (not CASES[i][1])


def test_coerce_defaults(spark):
    rows = [(1, json.dumps({"amount": "abc", "step": None})),
            (2, json.dumps({"type": None, "amount": "12.5", "nameOrig": "C7"})),
            (3, "not json")]
    df = spark.createDataFrame(rows, "request_seq long, body string")
    got = {r.request_seq: r for r in rq.coerce_defaults(df).collect()}
    assert set(got) == {1, 2}
    assert got[1].type == "TRANSFER" and got[1].amount == 0.0 and got[1].step == 0.0
    assert got[1].nameOrig == "" and got[1].nameDest == ""
    assert got[2].type is None and got[2].amount == 12.5 and got[2].nameOrig == "C7"


def test_text_after_the_object_is_refused(spark):
    good = ('{"step": 1, "type": "PAYMENT", "amount": 5, "nameOrig": "C1", "nameDest": "M1", "oldbalanceOrg": 1,'
            ' "newbalanceOrig": 1, "oldbalanceDest": 0, "newbalanceDest": 0}')
    after = ["", " \n", '{"x":1}', " }", "]", ',"x":{}', "],{}", " x}", ',"<end of body>"],{}']
    rows = [(i, None, "web", good + text) for i, text in enumerate(after)]
    frame = spark.createDataFrame(rows, "request_seq long, received_at timestamp, source string, body string")
    accepted = {r.request_seq: r.accepted for r in rq.record_contract(frame).collect()}
    assert [i for i, ok in accepted.items() if ok] == [0, 1]
    assert sorted(r.request_seq for r in rq.coerce_defaults(frame).collect()) == [0, 1]
