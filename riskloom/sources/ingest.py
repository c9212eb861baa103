"""Loading the transfer ledger: typed reads by column name, the processed Parquet copy, first-N
and exact uniform samples, and typed CSV reads with an inferred-type fallback."""

from __future__ import annotations

import hashlib
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.ranking import positions
from riskloom.sources.tables import LEDGER_COLUMNS

log = logging.getLogger(__name__)

# Declared storage type of each ledger column; binding is by name, never by position.
LEDGER_TYPES = {
    "seq": "bigint", "transaction_id": "string", "step": "int", "type": "string",
    "amount": "double", "nameOrig": "string", "oldbalanceOrg": "double",
    "newbalanceOrig": "double", "nameDest": "string", "oldbalanceDest": "double",
    "newbalanceDest": "double", "isFraud": "int", "isFlaggedFraud": "int",
    "received_at": "timestamp",
}
SCAN_COLUMNS = ("seq", "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
                "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud")
# An unquoted empty cell is null and a quoted empty cell ("") the empty string: the null marker
# is a control character that never occurs in ledger text, so only truly empty cells map to it.
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "\u0001",
                    "nanValue": "NaN", "mode": "PERMISSIVE"}

# Up to this many rows a top-k plan is cheapest; beyond it rows are numbered in a distributed
# way and filtered, so no single task merges a large top-k.
TOP_K_LIMIT = 10000


def typed(df: DataFrame, types: dict[str, str] = LEDGER_TYPES) -> DataFrame:
    """Cast each present column to its declared type by name."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in types.items() if c in df.columns])


def first_rows(df: DataFrame, order_cols: list[str], n: int) -> DataFrame:
    """The n first rows in ``order_cols`` order (all rows if fewer)."""
    if n <= TOP_K_LIMIT:
        return df.orderBy(*order_cols).limit(n)
    numbered = positions(df, order_cols, out="_first_pos")
    return numbered.filter(F.col("_first_pos") < n).drop("_first_pos")


def sample_exact(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) distinct rows, uniformly without replacement: rows are ordered by a
    seeded hash of seq (a fixed pseudo-random permutation) and the first n are kept."""
    keyed = df.withColumn("_sample_key", F.xxhash64(F.lit(seed), F.col("seq")))
    return first_rows(keyed, ["_sample_key", "seq"], n).drop("_sample_key")


def processed_path(shared: str, source: str) -> str:
    """Stable location of the processed copy of a ledger, below the shared folder."""
    digest = hashlib.sha1(source.encode()).hexdigest()[:16]
    return f"{shared}/riskloom/processed/transfers-{digest}"


def source_state(rows: DataFrame) -> str:
    """A digest of the names, sizes and times of the files that hold ``rows``, listed by Spark."""
    files = rows.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    found = files.distinct().agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("*"))).first()
    return f"{found[0]} {found[1]}"


def load_ledger(spark: SparkSession, source: str, processed: str) -> DataFrame:
    """The ledger typed and de-duplicated on seq. The processed Parquet copy below ``processed`` is
    reused while the files of ``source`` are those it was built from; otherwise a new one replaces it,
    so there is one copy at a time. A failed write only warns: the rows are still returned."""
    raw = spark.read.parquet(source)
    rows = typed(raw).dropDuplicates(["seq"]).select(*LEDGER_COLUMNS)
    copy, state = f"{processed}/rows", source_state(raw)

    def note(text: str) -> None:
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{processed}/source")

    try:
        if spark.read.text(f"{processed}/source").first()["value"] == state:
            return spark.read.parquet(copy)
    except AnalysisException:
        pass
    try:
        note("in progress")  # a copy cut off halfway is never taken for a whole one
        rows.write.mode("overwrite").option("compression", "snappy").parquet(copy)
        note(state)
        return spark.read.parquet(copy)
    except Exception as exc:
        log.warning("could not write the processed copy to %s: %s", processed, exc)
        return rows


def read_csv_typed(spark: SparkSession, path: str,
                   types: dict[str, str] = LEDGER_TYPES) -> DataFrame:
    """Read a headed CSV and bind the declared types by column name. If any non-empty cell
    cannot take its column's type, the whole file is read with inferred types instead."""
    raw = spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "false").csv(path)
    wanted = {c: t for c, t in types.items() if c in raw.columns}
    bad = [F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()).alias(c)
           for c, t in wanted.items() if t != "string"]
    failures = sum(raw.select(*bad).first()) if bad else 0
    if failures:
        return spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true").csv(path)
    return raw.select(*[F.col(c).try_cast(t).alias(c) if t != "string" else F.col(c)
                        for c, t in wanted.items()])
