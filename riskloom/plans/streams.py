"""Stream jobs run to completion over the requests landed so far (an available-now trigger):
each starts its streaming query with a checkpoint below the shared folder, waits until every
landed file is processed, and returns the committed output as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.training import find_bundle
from riskloom.plans.training import published_bundle
from riskloom.session import run_dir
from riskloom.sources import requests as rq
from riskloom.sources.tables import requests
from riskloom.streaming import payments
from riskloom.streaming import requests as st


def _run(query) -> None:
    query.awaitTermination()


def stream_score_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score the request stream by the rules; returns the scored accepted requests."""
    target = out or run_dir(spark, "stream-scoring")
    _run(st.start_scoring(spark, root, target))
    return st.read_output(spark, f"{target}/scored").select(*st.SCORED_COLUMNS)


def stream_audit_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every streamed request with its contract verdict and, when accepted, its decision."""
    target = out or run_dir(spark, "stream-audit")
    _run(st.start_scoring(spark, root, target))
    return st.read_output(spark, f"{target}/audit").select(
        "request_seq", "received_at", "source", "accepted", "violations", "transaction_id",
        "fraud_probability", "risk_level", "decision", "method", "score")


def stream_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running totals over the scored stream: the row after every landed request is counted."""
    target = out or run_dir(spark, "stream-metrics")
    _run(st.start_metrics(spark, root, target))
    return spark.read.parquet(f"{target}/metrics").select(
        "total_predictions", "high_risk_count", "alert_rate", "avg_probability")


def stream_payments_once(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each payment of the request stream scored and counted once, with the number of its attempts."""
    target = out or run_dir(spark, "stream-payments")
    _run(payments.start_payments(spark, root, target))
    return payments.payments_so_far(spark, target)


def stream_model_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The model version live at each accepted request's arrival."""
    target = out or run_dir(spark, "stream-refresh")
    _run(st.start_model_refresh(spark, root, target))
    return st.read_output(spark, f"{target}/stamped").select(
        "request_seq", "model_version", "features_used")


def serving_bundle(spark: SparkSession, path: str) -> st.ServingBundle | None:
    """The saved bundle below ``path`` as scoring needs it; None where none was saved."""
    found = find_bundle(spark, path)
    if found is None:
        return None
    model, card = found
    return st.ServingBundle(model=model, features=card.features,
                            threshold=card.optimal_threshold, amount_mean=card.amount_mean,
                            amount_std=card.amount_std, version=path.rsplit("/", 1)[-1])


def stream_score_requests_ml(spark: SparkSession, root: str, out: str | None = None,
                             bundle: str | None = None) -> DataFrame:
    """Score the request stream with the bundle at the path ``bundle`` and the rules together, by the
    rules alone where no model was saved. By default a bundle trained on ``root`` is used."""
    target = out or run_dir(spark, "stream-model-scoring")
    saved = serving_bundle(spark, bundle or published_bundle(spark, root))
    _run(st.start_model_scoring(spark, root, saved, target))
    return st.read_output(spark, f"{target}/scored").select(
        "request_seq", "transaction_id", "fraud_probability", "risk_level", "decision", "method",
        "model_version", "features_used")


def recent_predictions(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n latest scored stream requests, newest first."""
    scored = stream_score_requests(spark, root)
    return scored.orderBy(F.desc("received_at"), F.desc("request_seq")).limit(n).select(
        "received_at", "request_seq", "transaction_id", "fraud_probability", "risk_level",
        "decision")


def predict_probability(spark: SparkSession, root: str) -> DataFrame:
    """Fraud probability of every accepted request from the trained bundle."""
    bundle = serving_bundle(spark, published_bundle(spark, root))
    accepted = rq.record_contract(requests(spark, root)).filter("accepted")
    feats = st.model_inputs(rq.coerce_defaults(accepted), bundle.amount_mean, bundle.amount_std,
                            keep=("request_seq",))
    aligned = feats.select("request_seq", *st.align_columns(bundle.features))
    return st.fraud_probability(bundle.model, aligned).select("request_seq", "probability")
