"""Readers for the platform's tables, stored as one Parquet dataset per table under a root path.

The transfer ledger is delivered at least once: a record can arrive twice, and both copies share
``seq`` and every other value. ``ledger`` returns one row per ``seq``. Callers name the columns
they need, so the de-duplicating shuffle moves only those columns and the Parquet scan reads
only them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import spread

LEDGER_COLUMNS = (
    "seq", "transaction_id", "step", "type", "amount", "nameOrig", "oldbalanceOrg",
    "newbalanceOrig", "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud",
    "isFlaggedFraud", "received_at",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def unique_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for a table whose rows sharing a key are identical copies.

    Rows are hash-partitioned on the key and the copies dropped with a hash aggregate inside
    each partition; the result stays partitioned on the key, so a later join on it adds no
    exchange."""
    return df.repartition(key).distinct()


def ledger(spark: SparkSession, root: str, columns=None, rows_per_task: int | None = None) -> DataFrame:
    """Transfers, one row per seq, restricted to ``columns`` (seq always included).

    With ``rows_per_task`` no task gets many more rows than that, however large the ledger is: for jobs
    whose tasks hold far more than the rows' compressed size tells."""
    df = read_table(spark, root, "transfers")
    if columns is not None:
        df = df.select(*dict.fromkeys(["seq", *columns]))
    dealt = spread(df, "seq", df.count(), rows_per_task) if rows_per_task else df
    return unique_rows(df, "seq") if dealt is df else dealt.distinct()


def version_scores(spark: SparkSession, root: str, version: str) -> DataFrame:
    """One logged score per seq for a model version: (seq, probability, scored_at)."""
    scores = (read_table(spark, root, "model_scores")
              .filter(F.col("model_version") == version)
              .select("seq", "probability", "scored_at"))
    return unique_rows(scores, "seq")


def model_cards(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_cards")


def requests(spark: SparkSession, root: str) -> DataFrame:
    """Scoring requests, one row per request_seq (redelivered copies are identical)."""
    return unique_rows(read_table(spark, root, "transfer_requests"), "request_seq")


def uploads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "upload_batches")
