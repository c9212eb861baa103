"""Row-level features: each is a Column expression over one transfer, so they run inside
whole-stage code generation with no shuffle, on batches and on streams alike.

Arithmetic follows IEEE doubles: a null operand gives null, NaN gives NaN, and a zero divisor
gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.config import (
    AMOUNT_BAND_ABOVE, AMOUNT_BAND_MISSING, AMOUNT_BANDS, DEFAULT_TYPE_RISK, KNOWN_TYPES,
    SERVING_ACCOUNT_COUNT, SERVING_DEST_AVG_FACTOR, SERVING_ORIG_AVG_FACTOR, TYPE_RISK,
)
from riskloom.functions.numeric import col_of, flag, no_nan, pmod_int, ratio


# ---- transfer type ---------------------------------------------------------------------------

def type_one_hot(type_col: Column | str = "type", values=KNOWN_TYPES) -> dict[str, Column]:
    """type_<VALUE> = 1 when the type equals VALUE exactly, else 0 (null and unknown give 0)."""
    t = col_of(type_col)
    return {f"type_{v}": flag(t == v) for v in values}


def type_risk_score(type_col: Column | str = "type") -> Column:
    t = col_of(type_col)
    expr = None
    for name, weight in TYPE_RISK.items():
        expr = (F.when(t == name, F.lit(weight)) if expr is None
                else expr.when(t == name, F.lit(weight)))
    return expr.otherwise(F.lit(DEFAULT_TYPE_RISK))


def type_flags(type_col: Column | str = "type") -> dict[str, Column]:
    t = col_of(type_col)
    return {
        "is_transfer_or_cashout": flag(t.isin("TRANSFER", "CASH_OUT")),
        "is_cash_in": flag(t == "CASH_IN"),
    }


# ---- balances --------------------------------------------------------------------------------

def balance_changes() -> dict[str, Column]:
    o, n = F.col("oldbalanceOrg"), F.col("newbalanceOrig")
    do, dn = F.col("oldbalanceDest"), F.col("newbalanceDest")
    change_orig = o - n
    change_dest = dn - do
    return {
        "balance_change_orig": change_orig,
        "balance_change_dest": change_dest,
        "balance_change_ratio_orig": ratio(change_orig, o + 1),
        "balance_change_ratio_dest": ratio(change_dest, do + 1),
        "balance_diff": o - do,
    }


def balance_errors() -> dict[str, Column]:
    o, n, a = F.col("oldbalanceOrg"), F.col("newbalanceOrig"), F.col("amount")
    do, dn = F.col("oldbalanceDest"), F.col("newbalanceDest")
    error_orig = (o - n) - a
    return {
        "balance_error_orig": error_orig,
        "balance_error_dest": (dn - do) - a,
        "has_balance_error": flag(F.abs(no_nan(error_orig)) > 0.01),
    }


def balance_coverage() -> dict[str, Column]:
    o, n, a = F.col("oldbalanceOrg"), F.col("newbalanceOrig"), F.col("amount")
    do = F.col("oldbalanceDest")
    full = ratio(F.abs(o - n), o + 1)
    return {
        "amount_vs_balance_orig": ratio(a, o + 1),
        "amount_vs_balance_dest": ratio(a, do + 1),
        "is_full_balance_orig": flag(no_nan(full) > 0.9),
        "has_enough_balance": flag(no_nan(o) >= no_nan(a)),
    }


# ---- time ------------------------------------------------------------------------------------

def hour_of(step: Column | str = "step") -> Column:
    return pmod_int(col_of(step), 24).cast("int")


def day_of(step: Column | str = "step") -> Column:
    return pmod_int(F.floor(col_of(step) / F.lit(24)), 7).cast("int")


def calendar_parts(step: Column | str = "step") -> dict[str, Column]:
    day = day_of(step)
    return {"hour": hour_of(step), "day": day, "is_weekend": flag(day >= 5)}


def day_parts(step: Column | str = "step") -> dict[str, Column]:
    h = hour_of(step)
    return {
        "is_night": flag((h >= 22) | (h <= 5)),
        "is_morning": flag(h.between(6, 11)),
        "is_afternoon": flag(h.between(12, 17)),
        "is_evening": flag(h.between(18, 21)),
    }


# ---- amount ----------------------------------------------------------------------------------

def amount_log(amount: Column | str = "amount") -> Column:
    """ln(1 + amount); null for amount <= -1, NaN for NaN."""
    a = col_of(amount)
    return F.when(a.isNull() | (a <= -1), F.lit(None).cast("double")).otherwise(F.log1p(a))


def amount_category(amount: Column | str = "amount") -> Column:
    """Size band closed on the right; amount <= 0, null or NaN gives 'nan'."""
    a = no_nan(amount)
    expr = F.when(a.isNull() | (a <= 0), F.lit(AMOUNT_BAND_MISSING))
    for upper, name in AMOUNT_BANDS:
        expr = expr.when(a <= upper, F.lit(name))
    return expr.otherwise(F.lit(AMOUNT_BAND_ABOVE))


def amount_roundness(amount: Column | str = "amount") -> dict[str, Column]:
    """Remainders are exact on the double value; a null or NaN amount is neither round nor whole."""
    a = no_nan(amount)
    return {
        "is_rounded_amount": flag((a % 10) == 0),
        "is_very_round": flag((a % 1000) == 0),
        "has_decimals": F.coalesce(((a % 1) != 0).cast("int"), F.lit(1)),
    }


def interactions(orig_fraud_ratio: Column | None) -> dict[str, Column]:
    a = F.col("amount")
    risk = type_risk_score()
    change = F.col("oldbalanceOrg") - F.col("newbalanceOrig")
    out = {
        "amount_type_risk": a * risk,
        "balance_change_amount_interaction": change * a,
    }
    if orig_fraud_ratio is not None:
        out["amount_orig_fraud_ratio"] = a * orig_fraud_ratio
    out["type_risk_balance_change"] = risk * F.abs(change)
    return out


# ---- serving ---------------------------------------------------------------------------------

def serving_features(amount_mean: Column | float, amount_std: Column | float) -> dict[str, Column]:
    """The 25 stateless serving features of one request, all double.

    Serving has no account history, so the account profile is invented the same way for every
    request: ten earlier transfers on both sides, sender mean 0.8 x amount, receiver mean
    0.7 x amount, fraud ratio 0. Inputs must already be coerced (see coerce_defaults).
    """
    a, o, n = F.col("amount"), F.col("oldbalanceOrg"), F.col("newbalanceOrig")
    mean = amount_mean if isinstance(amount_mean, Column) else F.lit(float(amount_mean))
    std = amount_std if isinstance(amount_std, Column) else F.lit(float(amount_std))
    risk = type_risk_score()
    # The remainder is taken on the double: a step can be larger than any integer type.
    whole = F.signum("step") * (F.abs("step") - F.abs("step") % 1)
    hour = pmod_int(F.when(F.abs("step") < float("inf"), whole).otherwise(0.0), 24).cast("long")
    feats = {
        "step": F.col("step"),
        "amount": a,
        "oldbalanceOrg": o,
        "newbalanceOrig": n,
        "oldbalanceDest": F.col("oldbalanceDest"),
        "newbalanceDest": F.col("newbalanceDest"),
        **type_one_hot(),
        "type_risk_score": risk,
        "balance_change_orig": o - n,
        "balance_error_orig": o - n - a,
        "amount_vs_balance_orig": ratio(a, o + 1),
        "orig_txn_count": F.lit(SERVING_ACCOUNT_COUNT),
        "orig_avg_amount": a * F.lit(SERVING_ORIG_AVG_FACTOR),
        "orig_fraud_ratio": F.lit(0.0),
        "dest_txn_count": F.lit(SERVING_ACCOUNT_COUNT),
        "dest_avg_amount": a * F.lit(SERVING_DEST_AVG_FACTOR),
        "amount_log": amount_log(a),
        "amount_z_score": (a - mean) / (std + F.lit(1e-6)),
        "hour": hour,
        "is_night": flag((hour >= 22) | (hour <= 5)),
        "amount_type_risk": a * risk,
    }
    return {k: v.cast("double") for k, v in feats.items()}


def isolated_features(amount: Column | str = "amount") -> dict[str, Column]:
    """Training aggregates a single request would get if it were the whole table."""
    a = col_of(amount).cast("double")
    one, zero = F.lit(1), F.lit(0)
    return {
        "orig_txn_count": one, "dest_txn_count": one,
        "hour_frequency": F.lit(1.0), "day_frequency": F.lit(1.0),
        "amount_percentile": F.lit(1.0),
        "is_new_origin": one, "is_new_dest": one,
        "orig_avg_amount": a, "orig_max_amount": a, "orig_min_amount": a, "orig_sum_amount": a,
        "dest_avg_amount": a, "dest_max_amount": a, "dest_sum_amount": a,
        "orig_std_amount": F.lit(0.0), "dest_std_amount": F.lit(0.0),
        "orig_amount_range": F.lit(0.0), "time_since_last_txn": F.lit(0.0),
        "transactions_last_1h": zero, "transactions_last_5h": zero,
        "transactions_last_24h": zero, "transactions_last_168h": zero,
        "is_high_amount": zero,
        "amount_z_score": F.lit(None).cast("double"),
    }
