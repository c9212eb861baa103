"""The full training feature table: every ledger-derived feature, added in stage order
(type, balance, amount, accounts, time, interactions, velocity, encoding).

With all five types present and labels available it has 71 numeric features besides the two
label columns: 6 raw, 8 type, 12 balance, 7 amount, 18 account, 9 time, 4 interaction,
5 velocity and 2 encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import row_features as rf
from riskloom.operators import accounts, distribution, encoding, timeline
from riskloom.session import stored_copy

LABEL_COLUMNS = ("isFraud", "isFlaggedFraud")
NON_FEATURE_COLUMNS = ("seq", "transaction_id", "received_at", "type", "nameOrig", "nameDest",
                       "amount_category") + LABEL_COLUMNS


def training_features(df: DataFrame) -> DataFrame:
    """All training features of a labelled ledger (one row per seq).

    Ranks, profiles and timelines are worked out on the few columns they need. The rows themselves
    travel with their raw columns only: what a row tells by itself is added last."""
    rows = stored_copy(df, "training-rows")
    mean_std = distribution.amount_stats(rows)
    ranks = distribution.amount_value_ranks(rows)
    by_row = distribution.amount_percentile(rows.select("seq", "amount"), ranks).drop("amount").join(
        timeline.account_timeline(rows.select("seq", "nameOrig", "step")).drop("nameOrig", "step"), "seq")
    out = distribution.time_frequency(rows).join(by_row, "seq")
    out = accounts.attach(out, accounts.dest_profile_table(rows), "nameDest")
    out = accounts.attach(out, accounts.origin_profile_table(rows, with_fraud=True), "nameOrig")
    t = F.coalesce(F.col("type"), F.lit(encoding.MISSING_TYPE))
    types = encoding.vocabulary(rows, t)
    bands = encoding.vocabulary(rows, rf.amount_category())

    out = out.withColumns({**rf.type_one_hot(), "type_risk_score": rf.type_risk_score(), **rf.type_flags()})
    out = out.withColumns({**rf.balance_changes(), **rf.balance_errors(), **rf.balance_coverage()})
    out = distribution.amount_zscore(out.withColumn("amount_log", rf.amount_log()), mean_std)
    out = distribution.high_amount(out.withColumn("amount_category", rf.amount_category()), ranks=ranks)
    out = accounts.account_relative(out.withColumns(rf.amount_roundness()))
    out = out.withColumns({**rf.calendar_parts(), **rf.day_parts()})
    out = out.withColumns(rf.interactions(F.col("orig_fraud_ratio")))
    out = out.withColumns({**timeline.velocity_columns(),
                           "type_encoded": encoding.encode(t, types),
                           "amount_category_encoded": encoding.encode(F.col("amount_category"), bands)})
    return out.select(*df.columns, *[c for c in out.columns if c not in df.columns and c != "txn_no"])


def feature_columns(df: DataFrame) -> list[str]:
    """Numeric feature columns of a training table, in table order."""
    numeric = ("int", "bigint", "double", "float", "smallint", "tinyint")
    return [f.name for f in df.schema.fields
            if f.name not in NON_FEATURE_COLUMNS and f.dataType.simpleString() in numeric]
