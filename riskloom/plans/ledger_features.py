"""Per-transfer jobs over the ledger: rule scores and explanations, row-level features, account
profiles, ledger-wide statistics and each sender's timeline.

Every job reads the ledger de-duplicated on seq, restricted to the columns it needs, and returns
one row per seq (except the summaries). Each takes the Spark session and the folder holding the
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import row_features as rf
from riskloom.functions.numeric import no_nan
from riskloom.functions.rules import with_rule_results
from riskloom.operators import accounts, distribution, timeline
from riskloom.operators.decisions import rule_results
from riskloom.session import cut_lineage
from riskloom.sources.tables import ledger

RULE_INPUTS = ("type", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
               "newbalanceDest")


# ---- rules -----------------------------------------------------------------------------------

def rule_score(spark: SparkSession, root: str) -> DataFrame:
    """Score every transfer with the eight additive rules and list the rules that fired."""
    rows = ledger(spark, root, RULE_INPUTS)
    return with_rule_results(rows, with_reasons=False, with_fired=True).select("seq", "score", "fired")


def rule_reasons(spark: SparkSession, root: str) -> DataFrame:
    """One explanation sentence per fired rule, in rule order."""
    return with_rule_results(ledger(spark, root, RULE_INPUTS)).select("seq", "reasons")


def rule_decision(spark: SparkSession, root: str) -> DataFrame:
    """The rules' probability, risk level and decision for every transfer."""
    return rule_results(ledger(spark, root, RULE_INPUTS), with_reasons=False).select(
        "seq", "score", "fraud_probability", "risk_level", "decision", "method")


def rule_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many transfers, how much money and how many frauds the rules alone would approve,
    review and block. One shuffle-free projection feeding one map-side combined aggregate."""
    decided = rule_results(ledger(spark, root, RULE_INPUTS + ("isFraud",)), with_reasons=False)
    return (decided.groupBy("risk_level", "decision")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum(no_nan("amount")).alias("total_amount"),
                 F.sum("isFraud").cast("long").alias("fraud_count")))


# ---- row-level features ----------------------------------------------------------------------

def _project(spark, root, columns, features: dict) -> DataFrame:
    return ledger(spark, root, columns).select("seq", *[v.alias(k) for k, v in features.items()])


def type_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """One-hot encoding of the transfer type into the five known type columns."""
    return _project(spark, root, ["type"], rf.type_one_hot())


def type_risk(spark: SparkSession, root: str) -> DataFrame:
    return _project(spark, root, ["type"], {"type_risk_score": rf.type_risk_score()})


def type_flags(spark: SparkSession, root: str) -> DataFrame:
    return _project(spark, root, ["type"], rf.type_flags())


def balance_changes(spark: SparkSession, root: str) -> DataFrame:
    return _project(spark, root, ["oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
                                  "newbalanceDest"], rf.balance_changes())


def balance_errors(spark: SparkSession, root: str) -> DataFrame:
    return _project(spark, root, ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
                                  "newbalanceDest"], rf.balance_errors())


def balance_coverage(spark: SparkSession, root: str) -> DataFrame:
    return _project(spark, root, ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest"],
                    rf.balance_coverage())


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    return _project(spark, root, ["step"], rf.calendar_parts())


def day_parts(spark: SparkSession, root: str) -> DataFrame:
    return _project(spark, root, ["step"], rf.day_parts())


def amount_log(spark: SparkSession, root: str) -> DataFrame:
    return _project(spark, root, ["amount"], {"amount_log": rf.amount_log()})


def amount_bins(spark: SparkSession, root: str) -> DataFrame:
    return _project(spark, root, ["amount"], {"amount_category": rf.amount_category()})


def amount_roundness(spark: SparkSession, root: str) -> DataFrame:
    return _project(spark, root, ["amount"], rf.amount_roundness())


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Keep the supplied id; otherwise 'TXN_' + UTC arrival time (yyyyMMddHHmmss) + '_' + seq."""
    stamp = F.date_format(F.to_utc_timestamp(F.col("received_at"), F.current_timezone()),
                          "yyyyMMddHHmmss")
    generated = F.concat(F.lit("TXN_"), stamp, F.lit("_"), F.col("seq").cast("string"))
    return ledger(spark, root, ["transaction_id", "received_at"]).select(
        "seq", F.coalesce(F.col("transaction_id"), generated).alias("transaction_id"))


# ---- account profiles ------------------------------------------------------------------------

ORIGIN_PROFILE_COLUMNS = ("orig_txn_count", "orig_avg_amount", "orig_std_amount",
                          "orig_max_amount", "orig_min_amount", "orig_sum_amount",
                          "orig_amount_range")
DEST_PROFILE_COLUMNS = ("dest_txn_count", "dest_avg_amount", "dest_std_amount",
                        "dest_max_amount", "dest_sum_amount")


def account_rows(spark: SparkSession, root: str, columns) -> DataFrame:
    """De-duplicated ledger columns, materialised once: the rows feed both the per-account
    aggregate and the join back, which would otherwise scan and de-duplicate twice."""
    return cut_lineage(ledger(spark, root, columns))


def origin_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each transfer with its sender's whole-history amount profile."""
    rows = account_rows(spark, root, ["nameOrig", "amount"])
    out = accounts.attach(rows, accounts.origin_profile_table(rows), "nameOrig")
    return out.select("seq", *ORIGIN_PROFILE_COLUMNS)


def origin_fraud_history(spark: SparkSession, root: str) -> DataFrame:
    """Each transfer with its sender's fraud count and ratio, own row and later rows included."""
    rows = account_rows(spark, root, ["nameOrig", "isFraud"])
    out = accounts.attach(rows, accounts.origin_fraud_table(rows), "nameOrig")
    return out.select("seq", "orig_fraud_count", "orig_fraud_ratio")


def dest_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each transfer with its receiver's whole-history amount profile."""
    rows = account_rows(spark, root, ["nameDest", "amount"])
    out = accounts.attach(rows, accounts.dest_profile_table(rows), "nameDest")
    return out.select("seq", *DEST_PROFILE_COLUMNS)


def account_relative(spark: SparkSession, root: str) -> DataFrame:
    """Amount against the sender's and receiver's mean, and accounts seen only once."""
    rows = account_rows(spark, root, ["nameOrig", "nameDest", "amount"])
    orig = accounts.origin_profile_table(rows).select("nameOrig", "orig_txn_count",
                                                       "orig_avg_amount")
    dest = accounts.dest_profile_table(rows).select("nameDest", "dest_txn_count",
                                                     "dest_avg_amount")
    out = accounts.attach(accounts.attach(rows, orig, "nameOrig"), dest, "nameDest")
    return accounts.account_relative(out).select(
        "seq", "amount_vs_orig_avg", "amount_vs_dest_avg", "is_new_origin", "is_new_dest")


def interactions(spark: SparkSession, root: str) -> DataFrame:
    """Products of amount, type risk, sender balance change and sender fraud ratio."""
    rows = account_rows(spark, root, ["type", "amount", "oldbalanceOrg", "newbalanceOrig",
                                      "nameOrig", "isFraud"])
    out = accounts.attach(rows, accounts.origin_fraud_table(rows), "nameOrig")
    feats = rf.interactions(F.col("orig_fraud_ratio"))
    return out.select("seq", *[v.alias(k) for k, v in feats.items()])


# ---- ledger-wide statistics ------------------------------------------------------------------

def time_frequency(spark: SparkSession, root: str) -> DataFrame:
    return distribution.time_frequency(ledger(spark, root, ["step"])).select(
        "seq", "hour_frequency", "day_frequency")


def amount_zscore(spark: SparkSession, root: str) -> DataFrame:
    return distribution.amount_zscore(ledger(spark, root, ["amount"])).select(
        "seq", "amount_z_score")


def high_amount(spark: SparkSession, root: str) -> DataFrame:
    return distribution.high_amount(ledger(spark, root, ["amount"])).select(
        "seq", "is_high_amount")


def high_amount_approx(spark: SparkSession, root: str) -> DataFrame:
    return distribution.high_amount_approx(ledger(spark, root, ["amount"]))


def amount_percentile(spark: SparkSession, root: str) -> DataFrame:
    return distribution.amount_percentile(ledger(spark, root, ["amount"])).select(
        "seq", "amount_percentile")


# ---- sender timeline -------------------------------------------------------------------------

def account_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each sender's transfers numbered in (step, seq) order, sorted by sender, step and seq."""
    out = timeline.account_timeline(account_rows(spark, root, ["nameOrig", "step"]))
    return out.select("seq", "nameOrig", "step", "txn_no").orderBy("nameOrig", "step", "seq")


def time_since_last(spark: SparkSession, root: str) -> DataFrame:
    out = timeline.account_timeline(account_rows(spark, root, ["nameOrig", "step"]))
    return out.select("seq", "time_since_last_txn")


def velocity_counts(spark: SparkSession, root: str) -> DataFrame:
    out = timeline.account_timeline(account_rows(spark, root, ["nameOrig", "step"]))
    return out.select("seq", *[v.alias(k) for k, v in timeline.velocity_columns().items()])
