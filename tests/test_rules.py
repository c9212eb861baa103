"""Rule scores, reasons and decisions on hand-derived cases, and the model/rules arbitration."""

import math

import pytest
from pyspark.sql import functions as F

from riskloom.operators.decisions import hybrid, rule_results
from tests.helpers import transfers

# Example transfers and boundary cases: (case, type, amount, sender old, sender new,
# receiver old, receiver new, fired rules, score, decision).
CASES = [
    ("X1", "TRANSFER", 999999, 1000000, 1, 0, 999999, [1, 2, 3, 4, 5, 7, 8], 130, "BLOCK"),
    ("X2", "TRANSFER", 50000, 5000, 0, 1000, 51000, [2, 3, 5], 55, "REVIEW"),
    ("X3", "CASH_OUT", 500000, 600000, 100000, 0, 0, [1, 2, 6], 70, "BLOCK"),
    ("X4", "PAYMENT", 50, 1000, 950, 500, 550, [], 0, "APPROVE"),
    ("X5", "TRANSFER", 2450, 5000, 2550, 1000, 3450, [], 0, "APPROVE"),
    ("X6", "PAYMENT", 100, 1000, 900, 500, 600, [], 0, "APPROVE"),
    ("B1", "TRANSFER", 100000, 0, 0, 0, 0, [4], 15, "APPROVE"),
    ("B2", "PAYMENT", 100000.01, 0, 0, 0, 0, [1], 30, "REVIEW"),
    ("B3", "PAYMENT", 800, 1000, 200, 0, 0, [], 0, "APPROVE"),
    ("B4", "PAYMENT", 900, 1000, 100, 0, 0, [2], 25, "APPROVE"),
    ("B5", "PAYMENT", 990, 1000, 10, 0, 0, [2, 3], 45, "REVIEW"),
    ("B6", "PAYMENT", 1, 5, 4, 0, 0, [7], 20, "APPROVE"),
    ("B7", "CASH_OUT", 50000, 0, 0, 0, 0, [], 0, "APPROVE"),
    ("B8", "CASH_OUT", 60000, 61000, 1000, 0, 0, [2, 3, 6], 60, "BLOCK"),
    ("B9", "DEBIT", 10000, 0, 0, 0, 10000, [], 0, "APPROVE"),
    ("B10", "DEBIT", 10001, 0, 0, 0, 10001, [5], 10, "APPROVE"),
]


@pytest.fixture(scope="module")
def decided(spark):
    from riskloom.functions.rules import RuleInputs, fired_rules
    rows = [(i, c[1], float(c[2]), float(c[3]), float(c[4]), float(c[5]), float(c[6]))
            for i, c in enumerate(CASES)]
    df = rule_results(transfers(spark, rows)).withColumn(
        "fired", fired_rules(RuleInputs.from_columns()))
    return {r.seq: r for r in df.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_rule_cases(decided, i):
    case = CASES[i]
    row = decided[i]
    assert row.fired == case[7], case[0]
    assert row.score == case[8], case[0]
    assert row.decision == case[9], case[0]
    assert row.method == "rule_based"
    assert row.fraud_probability == pytest.approx(min(case[8] / 100, 0.99))


def test_reason_texts(decided):
    assert decided[1].reasons == ["Amount is 1000.0% of balance", "Balance 100.0% emptied",
                                  "Destination balance increased by $50,000.00"]
    assert decided[0].reasons[0] == "Very high amount ($999,999.00)"
    assert decided[0].fraud_probability == 0.99


def test_money_rounds_from_exact_double(spark):
    # 100000.125 is exact in binary, a true tie, which rounds to even; 100000.005 is stored
    # slightly above .005, so it rounds up.
    rows = [(1, "PAYMENT", 100000.125, 0.0, 0.0, 0.0, 0.0), (2, "PAYMENT", 100000.005, 0.0, 0.0, 0.0, 0.0)]
    got = {r.seq: r.reasons for r in rule_results(transfers(spark, rows)).collect()}
    assert got == {1: ["Very high amount ($100,000.12)"], 2: ["Very high amount ($100,000.01)"]}


def test_missing_and_nan_operands_never_fire(spark):
    nan = float("nan")
    rows = [(1, None, nan, nan, nan, nan, nan), (2, "TRANSFER", None, None, None, None, None),
            (3, "transfer", 200000.0, 0.0, 0.0, 0.0, 0.0), (4, " TRANSFER ", 200000.0, 0.0, 0.0, 0.0, 0.0)]
    got = {r.seq: r.score for r in rule_results(transfers(spark, rows)).collect()}
    assert got == {1: 0, 2: 0, 3: 30, 4: 30}


# Model probability, threshold, rule score -> decision, method, output probability.
HYBRID = [
    (None, 0.50, 0, "APPROVE", "rule_based", 0.0),
    (0.10, 0.50, 25, "APPROVE", "ml", 0.10),
    (0.10, 0.50, 30, "REVIEW", "rule_based", 0.30),
    (0.10, 0.50, 130, "BLOCK", "rule_based", 0.99),
    (0.30, 0.50, 130, "REVIEW", "ml", 0.30),
    (0.50, 0.50, 0, "BLOCK", "ml", 0.50),
    (0.28, 0.26, 0, "APPROVE", "ml", 0.28),
    (0.30, 0.26, 0, "BLOCK", "ml", 0.30),
]

# Transfers reaching a given rule score: 0, 25 (rule 2), 30 (rule 1), 130 (all but 6).
SCORE_ROWS = {
    0: ("PAYMENT", 50.0, 1000.0, 950.0, 500.0, 550.0),
    25: ("PAYMENT", 900.0, 1000.0, 100.0, 0.0, 0.0),
    30: ("PAYMENT", 100000.01, 0.0, 0.0, 0.0, 0.0),
    130: ("TRANSFER", 999999.0, 1000000.0, 1.0, 0.0, 999999.0),
}


@pytest.mark.parametrize("i", range(len(HYBRID)))
def test_hybrid_table(spark, i):
    p, t, score, decision, method, prob = HYBRID[i]
    row = transfers(spark, [(1, *SCORE_ROWS[score])]).withColumn("p", F.lit(p).cast("double"))
    out = hybrid(row, F.col("p"), F.lit(t)).first()
    assert (out.decision, out.method) == (decision, method)
    assert math.isclose(out.fraud_probability, prob)
    if method == "ml":
        assert out.score is None and out.reasons is None
    else:
        assert out.score == score
