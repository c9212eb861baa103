"""Jobs for investigators: frauds grouped into cases, the way of stolen money, and the reasons behind a
model's score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numeric import no_nan
from riskloom.operators import training as tr
from riskloom.operators.components import groups_by_shared_keys
from riskloom.operators.explanations import explain_scores, model_leaves
from riskloom.operators.money_trail import money_trail
from riskloom.plans.training import TRAIN_COLUMNS, published_bundle
from riskloom.session import ROWS_PER_TASK, cut_lineage, run_dir
from riskloom.sources.tables import ledger


def fraud_cases(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One row per case: confirmed frauds that share accounts, directly or through other frauds.

    Each fraud's seq and its case go to a table below ``output``, for whoever works on the case."""
    columns = ["isFraud", "nameOrig", "nameDest", "amount", "step"]
    frauds = cut_lineage(ledger(spark, root, columns).filter("isFraud = 1"))
    target = output or run_dir(spark, "fraud-cases")
    (groups_by_shared_keys(frauds, "seq", ["nameOrig", "nameDest"])
     .withColumnRenamed("group", "case_id").write.parquet(target))
    rows = frauds.join(spark.read.parquet(target), "seq")
    # An account is in one case only, so its rows are counted once by account and case.
    accounts = (rows.select("case_id", F.explode(F.array("nameOrig", "nameDest")).alias("account"))
                .filter("account != ''").distinct()
                .groupBy("case_id").agg(F.count(F.lit(1)).alias("accounts")))
    return rows.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("frauds"), F.coalesce(F.sum(no_nan("amount")), F.lit(0.0)).alias("total_amount"),
        F.min("step").alias("first_step"), F.max("step").alias("last_step")).join(
        accounts, "case_id", "left").select(
        "case_id", "frauds", F.coalesce("accounts", F.lit(0)).alias("accounts"), "total_amount",
        "first_step", "last_step")


def follow_stolen_money(spark: SparkSession, root: str) -> DataFrame:
    """Every transfer that may have moved the money of a confirmed fraud on, and who was paid, so that the
    money can be frozen wherever it has gone."""
    columns = ["step", "type", "amount", "nameOrig", "nameDest", "isFraud"]
    return money_trail(ledger(spark, root, columns, ROWS_PER_TASK))


def explain_model_scores(spark: SparkSession, root: str, bundle: str | None = None) -> DataFrame:
    """Each transfer's score by the trained fraud model, with what every model input added to it."""
    path = bundle or published_bundle(spark, root)
    model, card = tr.load_bundle(spark, path)
    leaves = model_leaves(spark, f"{path}/model", list(model.stages[-1].treeWeights))
    rows = tr.model_inputs(tr.coerce_numbers(ledger(spark, root, TRAIN_COLUMNS)), card.amount_mean,
                           card.amount_std, keep=("seq",))
    return explain_scores(rows.select("seq", *tr.align_columns(card.features)), "seq", card.features, leaves)
