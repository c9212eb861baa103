"""Fixed business values shared by every job: transfer types, rules, tiers and feature lists.

These values define the decision policy and the model interface, so they live in one place
and every job (batch or stream) reads them from here.
"""

from __future__ import annotations

import math

# The five transfer types a request may carry, in alphabetical order (the one-hot column order).
KNOWN_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")

# Fixed risk weight per transfer type; any other value (unknown, null, other case) weighs 0.5.
TYPE_RISK = {"TRANSFER": 0.8, "CASH_OUT": 0.7, "DEBIT": 0.3, "PAYMENT": 0.2, "CASH_IN": 0.1}
DEFAULT_TYPE_RISK = 0.5

# Points of the eight additive fraud rules, by rule number.
RULE_POINTS = {1: 30, 2: 25, 3: 20, 4: 15, 5: 10, 6: 15, 7: 20, 8: 10}

# Rule-score tiers: score >= 60 is HIGH / BLOCK, score >= 30 MEDIUM / REVIEW, else LOW / APPROVE.
RULE_HIGH_SCORE = 60
RULE_MEDIUM_SCORE = 30
RULE_PROBABILITY_CAP = 0.99

# Model tiers: p below the fixed low cut is LOW; below the version threshold MEDIUM; else HIGH.
MODEL_LOW_CUT = 0.30
DEFAULT_THRESHOLD = 0.50

# Dashboard policy cut-offs and the fixed reporting band edges.
POLICY_APPROVE_CUT = 0.30
POLICY_BLOCK_CUT = 0.75
BAND_HIGH = 0.7
BAND_MEDIUM = 0.3

# Amount statistics used by the serving z-score when a model card carries none.
SERVING_AMOUNT_MEAN = 181349.35
SERVING_AMOUNT_STD = 627939.33

# Invented account profile used at serving time, where no account history is available.
SERVING_ACCOUNT_COUNT = 10.0
SERVING_ORIG_AVG_FACTOR = 0.8
SERVING_DEST_AVG_FACTOR = 0.7

# The 25 serving features in the order models store them.
SERVING_FEATURES = (
    "step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
    "type_CASH_IN", "type_CASH_OUT", "type_DEBIT", "type_PAYMENT", "type_TRANSFER",
    "type_risk_score", "balance_change_orig", "balance_error_orig", "amount_vs_balance_orig",
    "orig_txn_count", "orig_avg_amount", "orig_fraud_ratio", "dest_txn_count", "dest_avg_amount",
    "amount_log", "amount_z_score", "hour", "is_night", "amount_type_risk",
)

# The nine columns a scoring input must have, and the two more that training needs.
SCORING_COLUMNS = (
    "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
    "nameDest", "oldbalanceDest", "newbalanceDest",
)
TRAINING_COLUMNS = SCORING_COLUMNS + ("isFraud", "isFlaggedFraud")
MONEY_COLUMNS = ("amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")
RAW_NUMERIC_COLUMNS = ("step",) + MONEY_COLUMNS

# Accepted upload header spellings (lower case, trimmed) and the canonical column each maps to.
HEADER_ALIASES = {
    "step": "step", "steps": "step", "time_step": "step",
    "type": "type", "txn_type": "type", "transaction_type": "type",
    "amount": "amount", "amt": "amount", "transaction_amount": "amount",
    "nameorig": "nameOrig", "origin": "nameOrig", "origin_account": "nameOrig",
    "oldbalanceorg": "oldbalanceOrg", "origin_balance": "oldbalanceOrg",
    "newbalanceorig": "newbalanceOrig", "origin_balance_after": "newbalanceOrig",
    "namedest": "nameDest", "destination": "nameDest", "dest_account": "nameDest",
    "oldbalancedest": "oldbalanceDest", "dest_balance": "oldbalanceDest",
    "newbalancedest": "newbalanceDest", "dest_balance_after": "newbalanceDest",
}

# Amount size bands, closed on the right: (upper bound, name); above the last bound is "huge".
AMOUNT_BANDS = ((100.0, "micro"), (1000.0, "small"), (10000.0, "medium"), (100000.0, "large"))
AMOUNT_BAND_ABOVE = "huge"
AMOUNT_BAND_MISSING = "nan"


def tuning_grid(start: float = 0.1, stop: float = 0.9, step: float = 0.05) -> list[float]:
    """Threshold grid as a floating-point arange fills it: start + i * ((start + step) - start).

    The drift is deliberate: 0.35 appears as 0.3500000000000001, so a score of exactly 0.35
    counts as negative there, the same as in the tuning code this policy was built with.
    """
    delta = (start + step) - start
    count = math.ceil((stop - start) / step)
    return [start + i * delta for i in range(count)]


DEFAULT_SEED = 42
TEST_FRACTION = 0.15
VALIDATION_FRACTION = 0.25
MAX_POSITIVE_WEIGHT = 100.0
