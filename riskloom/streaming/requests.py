"""Structured Streaming jobs over the scoring-request feed.

Requests arrive as files in the landing folder, in any order and as late as they like. Each job
reads them as a stream, drops redelivered copies of a request_seq, checks the request contract,
and scores accepted requests with the same Column expressions the batch jobs use. Which requests
earlier batches held is kept next to the output, by day of arrival: copies share it, so a batch
reads only the days it holds itself, and no request is ever too late to count.

Outputs are written per micro-batch into ``batch_id=<n>`` folders with overwrite, so a batch
replayed after a restart replaces its own output instead of adding rows twice; the checkpoint
records which batches are committed, so a restart neither repeats nor skips input.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import SERVING_FEATURES
from riskloom.functions.rules import with_rule_results
from riskloom.functions.tiers import round4
from riskloom.operators.decisions import hybrid
from riskloom.operators.training import align_columns, fraud_probability, model_inputs
from riskloom.sources import requests as rq
from riskloom.sources.tables import table_path

SCORED_COLUMNS = ("request_seq", "transaction_id", "fraud_probability", "risk_level", "decision",
                  "method", "score", "reasons", "received_at")


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.getFileStatus(hpath).isDirectory()


def read_table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Stream a table's files: the table folder itself, or the single file by name filter."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])


@contextmanager
def unseen_requests(batch: DataFrame, out: str, job: str, batch_id: int) -> Iterator[DataFrame]:
    """The batch's requests that no earlier batch of the job held, one row per request_seq. They are
    kept in memory until the block ends.

    What this batch brings is recorded under its own number, and only smaller numbers are looked
    up, so a batch replayed after a failure finds the same requests again."""
    spark, folder = batch.sparkSession, f"{out}/_seen/{job}"
    rows = batch.dropDuplicates(["request_seq"]).withColumn("_day", F.to_date("received_at"))
    fs, hpath = _file_system(spark, folder)
    if batch_id and fs.exists(hpath):
        days = [r[0] for r in rows.select("_day").distinct().collect()]
        seen = (spark.read.schema("request_seq long, batch_id long, _day date").parquet(folder)
                .filter((F.col("batch_id") < batch_id) & F.col("_day").isin(days)))
        rows = rows.join(seen.select("request_seq"), "request_seq", "left_anti")
    rows = rows.persist()
    try:
        (rows.select("request_seq", "_day").write.mode("overwrite").partitionBy("_day")
         .parquet(f"{folder}/batch_id={batch_id}"))
        yield rows.drop("_day")
    finally:
        rows.unpersist()


def checked_requests(df: DataFrame) -> DataFrame:
    """Requests with the contract verdict and typed fields."""
    return rq.request_fields(rq.record_contract(df))


def rule_scored(df: DataFrame) -> DataFrame:
    """Accepted requests decided by the rules alone, as response records."""
    ruled = with_rule_results(df.filter("accepted"))
    return ruled.select(
        "request_seq", rq.request_ids().alias("transaction_id"),
        round4(F.col("fraud_probability")).alias("fraud_probability"),
        "risk_level", "decision", "method", "score", "reasons", "received_at")


def score_requests(df: DataFrame) -> DataFrame:
    """Rule-scored accepted requests of a (batch or streaming) frame of raw requests."""
    return rule_scored(checked_requests(df))


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def start_scoring(spark: SparkSession, root: str, out: str, available_now: bool = True):
    """Score the request stream into ``out``: scored/ (accepted requests), quarantine/
    (rejected requests with their violations) and audit/ (every input with its result)."""
    requests = read_table_stream(spark, root, "transfer_requests")

    def write(batch: DataFrame, batch_id: int) -> None:
        with unseen_requests(batch, out, "scoring", batch_id) as new:
            checked = checked_requests(new).persist()
            scored = rule_scored(checked)
            _write_batch(scored, f"{out}/scored", batch_id)
            _write_batch(checked.filter(~F.col("accepted")).select(
                "request_seq", "received_at", "source", "body", "violations"),
                f"{out}/quarantine", batch_id)
            audit = checked.select("request_seq", "received_at", "source", "body", "accepted",
                                   "violations").join(
                scored.select("request_seq", "transaction_id", "fraud_probability", "risk_level",
                              "decision", "method", "score"), "request_seq", "left")
            _write_batch(audit, f"{out}/audit", batch_id)
            checked.unpersist()

    writer = requests.writeStream.foreachBatch(write).option(
        "checkpointLocation", f"{out}/_checkpoints/scoring")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_output(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(folder).drop("batch_id")


def start_metrics(spark: SparkSession, root: str, out: str, available_now: bool = True):
    """Running service metrics over the scored stream. Each micro-batch adds its own totals under
    ``out``/totals and overwrites the current metrics row under ``out``/metrics."""
    requests = read_table_stream(spark, root, "transfer_requests")

    def write(batch: DataFrame, batch_id: int) -> None:
        with unseen_requests(batch, out, "metrics", batch_id) as new:
            scored = score_requests(new)
            _write_batch(scored.agg(
                F.count(F.lit(1)).alias("total"),
                F.count_if(F.col("risk_level") == "HIGH").alias("high"),
                F.coalesce(F.sum("fraud_probability"), F.lit(0.0)).alias("probability")),
                f"{out}/totals", batch_id)
            total, high = F.sum("total"), F.sum("high")
            (spark.read.parquet(f"{out}/totals").filter(F.col("batch_id") <= batch_id)
             .agg(total.alias("total_predictions"), high.alias("high_risk_count"),
                  F.coalesce(F.try_divide(high, total), F.lit(0.0)).alias("alert_rate"),
                  F.try_divide(F.sum("probability"), total).alias("avg_probability"))
             .withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/metrics"))

    writer = requests.writeStream.foreachBatch(write).option(
        "checkpointLocation", f"{out}/_checkpoints/metrics")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def live_versions(requests: DataFrame, cards: DataFrame) -> DataFrame:
    """Per request, the card published most recently at or before its arrival (ties by the larger
    version): request_seq, model_version, features_used; nulls when none is live yet."""
    # The registry holds one row per published model version, a small fixed set.
    registry = F.broadcast(cards.select(
        F.col("model_version").alias("_version"), F.col("published_at").alias("_published"),
        F.size("features").alias("_features_used")))
    matched = requests.join(registry, F.col("_published") <= F.col("received_at"), "left")
    latest = F.max_by(F.struct("_version", "_features_used"),
                      F.struct("_published", "_version"))
    return (matched.groupBy("request_seq").agg(latest.alias("_live"))
            .select("request_seq", F.col("_live._version").alias("model_version"),
                    F.col("_live._features_used").cast("int").alias("features_used")))


def start_model_refresh(spark: SparkSession, root: str, out: str, available_now: bool = True):
    """Stamp accepted requests with the model version live at their arrival. The registry is
    re-read for every micro-batch, so a newly published card applies to later requests, and the
    versions used by each batch are recorded next to its output."""
    requests = read_table_stream(spark, root, "transfer_requests")

    def write(batch: DataFrame, batch_id: int) -> None:
        with unseen_requests(batch, out, "refresh", batch_id) as new:
            accepted = rq.record_contract(new).filter(
                "accepted").select("request_seq", "received_at")
            cards = spark.read.parquet(table_path(root, "model_cards"))
            stamped = live_versions(accepted, cards).persist()
            _write_batch(stamped, f"{out}/stamped", batch_id)
            _write_batch(stamped.groupBy("model_version").agg(F.count(F.lit(1)).alias("requests")),
                         f"{out}/versions_used", batch_id)
            stamped.unpersist()

    writer = requests.writeStream.foreachBatch(write).option(
        "checkpointLocation", f"{out}/_checkpoints/refresh")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


@dataclass(frozen=True)
class ServingBundle:
    """A fitted model with what scoring needs from its card."""

    model: PipelineModel
    features: list[str]
    threshold: float
    amount_mean: float
    amount_std: float
    version: str


def model_scored(df: DataFrame, bundle: ServingBundle | None) -> DataFrame:
    """Accepted requests scored by the model and the rules together (hybrid decision); by the rules
    alone when there is no model."""
    accepted = df.filter("accepted")
    if bundle is None:
        return hybrid(accepted, F.lit(None).cast("double"), F.lit(0.5)).select(
            "request_seq", rq.request_ids().alias("transaction_id"), "fraud_probability", "risk_level",
            "decision", "method", F.lit(None).cast("string").alias("model_version"),
            F.lit(0).alias("features_used"))
    coerced = rq.coerce_defaults(accepted.select("request_seq", "received_at", "body"))
    feats = model_inputs(coerced, bundle.amount_mean, bundle.amount_std,
                         keep=("request_seq",))
    aligned = feats.select("request_seq", *align_columns(bundle.features, SERVING_FEATURES))
    probs = fraud_probability(bundle.model, aligned).select("request_seq", "probability")
    joined = accepted.join(probs, "request_seq", "left")
    decided = hybrid(joined, F.col("probability"), F.lit(bundle.threshold))
    return decided.select(
        "request_seq", rq.request_ids().alias("transaction_id"), "fraud_probability",
        "risk_level", "decision", "method", F.lit(bundle.version).alias("model_version"),
        F.lit(len(bundle.features)).alias("features_used"))


def start_model_scoring(spark: SparkSession, root: str, bundle: ServingBundle | None, out: str,
                        available_now: bool = True):
    """Score the request stream with a model bundle (None: no model yet) and the rules; write responses
    and an audit log of every input with its result."""
    requests = read_table_stream(spark, root, "transfer_requests")

    def write(batch: DataFrame, batch_id: int) -> None:
        with unseen_requests(batch, out, "model-scoring", batch_id) as new:
            checked = checked_requests(new).persist()
            scored = model_scored(checked, bundle).persist()
            _write_batch(scored, f"{out}/scored", batch_id)
            audit = checked.select("request_seq", "received_at", "source", "body", "accepted",
                                   "violations").join(scored, "request_seq", "left")
            _write_batch(audit, f"{out}/audit", batch_id)
            scored.unpersist()
            checked.unpersist()

    writer = requests.writeStream.foreachBatch(write).option(
        "checkpointLocation", f"{out}/_checkpoints/model-scoring")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
