"""Data-quality jobs over the transfer ledger: the training-data checks, profiles and schema
narrowing. They report; no job drops a row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import quality
from riskloom.session import ROWS_PER_TASK
from riskloom.sources.tables import ledger, read_table


def validate_transfers(spark: SparkSession, root: str) -> DataFrame:
    """The training-data checks in order, one row per issue found; empty when valid."""
    return quality.validation_report(ledger(spark, root))


def invalid_types(spark: SparkSession, root: str) -> DataFrame:
    """Distinct type values outside the five known types, over all delivered rows."""
    return quality.invalid_types(read_table(spark, root, "transfers"))


def negative_amounts(spark: SparkSession, root: str) -> DataFrame:
    return quality.negative_amounts(ledger(spark, root, ["amount"]))


def null_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns holding a null (or NaN for doubles), with how many rows do."""
    counts = quality.null_counts(ledger(spark, root))
    return counts.filter("null_count > 0")


def label_presence(spark: SparkSession, root: str) -> DataFrame:
    return quality.label_presence(ledger(spark, root, ["isFraud"]))


def ledger_consistency(spark: SparkSession, root: str) -> DataFrame:
    return quality.ledger_consistency(
        ledger(spark, root, ["amount", "oldbalanceOrg", "newbalanceOrig"]))


def dataset_stats(spark: SparkSession, root: str) -> DataFrame:
    columns = len(read_table(spark, root, "transfers").columns)
    return quality.dataset_stats(ledger(spark, root, ["amount", "isFraud"]), columns)


def type_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.type_counts(ledger(spark, root, ["type"]))


def column_profile(spark: SparkSession, root: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Type, size and distinct values of each column. Counting distinct values holds every row once per
    column, so tasks get bounded portions of the ledger."""
    return quality.column_profile(ledger(spark, root, rows_per_task=rows_per_task))


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct-value estimates per column over all delivered rows (copies change no count)."""
    return quality.approx_column_profile(read_table(spark, root, "transfers"))


def narrow_types(spark: SparkSession, root: str) -> DataFrame:
    return quality.narrow_types(ledger(spark, root, rows_per_task=ROWS_PER_TASK))
