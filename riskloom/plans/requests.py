"""Jobs over the landing table of scoring requests: the request contract, coercion into model
inputs, the serving feature vector and its alignment to a model's feature list, and the
effective settings of each published model card."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import SERVING_AMOUNT_MEAN, SERVING_AMOUNT_STD
from riskloom.functions.row_features import amount_category, isolated_features as isolated
from riskloom.operators import encoding
from riskloom.operators.training import align_columns, model_inputs
from riskloom.session import run_dir
from riskloom.sources import requests as rq
from riskloom.sources.tables import ledger, model_cards, requests

LIVE_VERSION = "v1.2.0"


def judged_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every request as it arrived, with its verdict and every contract violation in order."""
    return rq.record_contract(requests(spark, root)).select(
        "request_seq", "received_at", "source", "body", "accepted", "violations")


def record_contract(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Each request accepted or quarantined, with every contract violation in order.

    The requests themselves go to two folders below ``output``: ``accepted=true`` for scoring and
    ``accepted=false``, the quarantine, for whoever mends them."""
    target = output or run_dir(spark, "request-contract")
    judged = judged_requests(spark, root)
    judged.write.partitionBy("accepted").parquet(target)
    return spark.read.schema(judged.schema).parquet(target).select(
        "request_seq", "accepted", "violations")


def coerce_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Requests made usable by the model: defaults for missing fields, zero for bad numbers."""
    return rq.coerce_defaults(requests(spark, root)).select(
        "request_seq", "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
        "nameDest", "oldbalanceDest", "newbalanceDest")


def card_amount_stats(spark: SparkSession, root: str, version: str) -> tuple[Column, Column]:
    """The card's amount mean and std when both are set, else the serving defaults, as scalar
    subqueries over the one card row."""
    card = model_cards(spark, root).filter(F.col("model_version") == version)
    both = F.col("amount_mean").isNotNull() & F.col("amount_std").isNotNull()
    stats = card.select(F.max(F.when(both, F.col("amount_mean"))).alias("m"),
                        F.max(F.when(both, F.col("amount_std"))).alias("s"))
    return (F.coalesce(stats.select("m").scalar(), F.lit(SERVING_AMOUNT_MEAN)),
            F.coalesce(stats.select("s").scalar(), F.lit(SERVING_AMOUNT_STD)))


def serving_features(spark: SparkSession, root: str, version: str = LIVE_VERSION) -> DataFrame:
    """The 25 stateless serving features of every request."""
    mean, std = card_amount_stats(spark, root, version)
    return model_inputs(rq.coerce_defaults(requests(spark, root)), mean, std,
                        keep=("request_seq",))


def align_features(spark: SparkSession, root: str, version: str = LIVE_VERSION) -> DataFrame:
    """Each request's serving features laid out as the version's model expects them."""
    features = model_cards(spark, root).filter(F.col("model_version") == version) \
        .select("features").first()["features"]
    feats = serving_features(spark, root, version)
    return feats.select("request_seq",
                        F.array(*align_columns(features)).alias("feature_values"))


def isolated_features(spark: SparkSession, root: str) -> DataFrame:
    """The training aggregates a request would get if it were the whole table."""
    coerced = rq.coerce_defaults(requests(spark, root))
    return coerced.select("request_seq",
                          *[v.alias(k) for k, v in isolated(F.col("amount")).items()])


def ledger_vocabularies(spark: SparkSession, root: str) -> tuple[list[str], list[str]]:
    rows = ledger(spark, root, ["type", "amount"])
    types = encoding.vocabulary(rows, F.coalesce(F.col("type"), F.lit(encoding.MISSING_TYPE)))
    bands = encoding.vocabulary(rows, amount_category())
    return types, bands


def label_encode_unseen(spark: SparkSession, root: str) -> DataFrame:
    """Requests encoded with the ledger's vocabularies; unseen values become the first class."""
    types, bands = ledger_vocabularies(spark, root)
    coerced = rq.coerce_defaults(requests(spark, root))
    t_val, t_code = encode_pair(F.coalesce(F.col("type"), F.lit(encoding.MISSING_TYPE)), types)
    b_val, b_code = encode_pair(amount_category(), bands)
    return coerced.select("request_seq", t_val.alias("type"), t_code.alias("type_encoded"),
                          b_val.alias("amount_category"), b_code.alias("amount_category_encoded"))


def encode_pair(value: Column, vocab: list[str]) -> tuple[Column, Column]:
    return encoding.encode_or_first(value, vocab)


def model_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Effective scoring settings per published card: threshold 0.50 when unset, the serving
    amount statistics unless the card sets both, and the feature list with its length."""
    both = F.col("amount_mean").isNotNull() & F.col("amount_std").isNotNull()
    return model_cards(spark, root).select(
        "model_version", "model_type",
        F.coalesce("optimal_threshold", F.lit(0.5)).alias("threshold"),
        F.when(both, F.col("amount_mean")).otherwise(F.lit(SERVING_AMOUNT_MEAN)).alias("amount_mean"),
        F.when(both, F.col("amount_std")).otherwise(F.lit(SERVING_AMOUNT_STD)).alias("amount_std"),
        F.size("features").alias("features_used"), "features", "published_at")

