"""Ledger loading jobs: the processed copy, capped scans and exact samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import run_dir, shared_dir
from riskloom.sources.ingest import LEDGER_TYPES, SCAN_COLUMNS, first_rows, load_ledger, \
    processed_path, sample_exact as draw, typed
from riskloom.sources.tables import ledger, read_table, table_path


def ingest_transfers(spark: SparkSession, root: str, n: int | None = None,
                     processed: str | None = None) -> DataFrame:
    """The typed, de-duplicated ledger, kept as a processed Parquet copy that later runs reuse;
    with ``n``, an exact uniform sample of min(n, rows) of it."""
    source = table_path(root, "transfers")
    target = processed or processed_path(shared_dir(spark), source)
    rows = load_ledger(spark, source, target)
    return draw(rows, n) if n is not None else rows


def scan_capped(spark: SparkSession, root: str, chunk_size: int = 100000,
                chunks: int = 21) -> DataFrame:
    """The chunk_size x chunks first delivered rows in arrival (seq) order."""
    return first_rows(ledger(spark, root, SCAN_COLUMNS), ["seq"], chunk_size * chunks)


def scan_preview(spark: SparkSession, root: str) -> DataFrame:
    """The 10-row preview: the same scan with one chunk of ten rows."""
    return scan_capped(spark, root, chunk_size=10, chunks=1)


def sample_exact(spark: SparkSession, root: str, n: int = 200000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) ledger rows drawn uniformly without replacement, reproducibly."""
    return draw(ledger(spark, root, SCAN_COLUMNS), n, seed)


def scan_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The ledger as stored, every delivered record, with the declared types bound by name."""
    return typed(read_table(spark, root, "transfers"), LEDGER_TYPES)


def write_parquet(df: DataFrame, target: str) -> None:
    """Write a table as Snappy-compressed Parquet, replacing what the target held."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(target)


def sink_parquet(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the de-duplicated ledger as a Snappy Parquet table and read it back."""
    target = output or run_dir(spark, "ledger-parquet")
    write_parquet(ledger(spark, root), target)
    return spark.read.parquet(target)
