"""Streamed payments counted once, however often a client sent the request again.

Requests with the same source and body are attempts at one payment as long as each came less than a
minute after the one before. A micro-batch writes the series of attempts that it holds itself, as one
short row each. Series that touch are joined on reading, so a late request can still join two of them,
and no micro-batch has to read or rewrite what earlier ones found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.rules import with_rule_results
from riskloom.functions.tiers import round4
from riskloom.streaming.requests import (
    _write_batch, checked_requests, read_output, read_table_stream, unseen_requests,
)

#: Microseconds of silence that end a series of attempts.
PAUSE = 60_000_000
RESULT = ("fraud_probability", "risk_level", "decision")
SERIES = ("source string, payment string, first_at long, last_at long, request_seq long, attempts long, "
          "fraud_probability double, risk_level string, decision string")


def attempts_by_minute(checked: DataFrame) -> DataFrame:
    """Accepted ones of ``checked_requests`` scored by the rules and added up by source, body (as its SHA-256) and minute.

    Two requests within a minute of the clock are less than 60 seconds apart, so each row is part of
    one series. However many requests repeat one body, it has one row a minute at most."""
    scored = with_rule_results(checked.filter("accepted"), with_reasons=False)
    at = F.unix_micros("received_at")
    first = F.min(F.struct(at.alias("at"), "request_seq"))
    return (scored.withColumn("fraud_probability", round4(F.col("fraud_probability")))
            .groupBy("source", F.sha2("body", 256).alias("payment"), F.floor(at / PAUSE).alias("minute"))
            .agg(first.alias("first"), F.max(at).alias("last_at"), F.count(F.lit(1)).alias("attempts"),
                 *[F.any_value(c).alias(c) for c in RESULT])
            .select("source", "payment", F.col("first.at").alias("first_at"), "last_at", "first.request_seq",
                    "attempts", *RESULT))


def join_series(parts: DataFrame) -> DataFrame:
    """Parts of series joined wherever less than a minute lies between them, or they overlap."""
    in_time = Window.partitionBy("source", "payment").orderBy("first_at", "last_at", "request_seq")
    silent = F.col("first_at") - F.max("last_at").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.withColumn("starts", F.coalesce(silent >= PAUSE, F.lit(True)).cast("int"))
    numbered = starts.withColumn("series", F.sum("starts").over(
        in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy("source", "payment", "series")
            .agg(F.min(F.struct("first_at", "request_seq")).alias("first"), F.max("last_at").alias("last_at"),
                 F.sum("attempts").alias("attempts"), *[F.any_value(c).alias(c) for c in RESULT])
            .select("source", "payment", "first.first_at", "last_at", "first.request_seq", "attempts", *RESULT))


def start_payments(spark: SparkSession, root: str, out: str, available_now: bool = True):
    """Write the series of attempts that each micro-batch of the request stream holds to ``out``/series."""
    requests = read_table_stream(spark, root, "transfer_requests")

    def write(batch: DataFrame, batch_id: int) -> None:
        with unseen_requests(batch, out, "payments", batch_id) as new:
            # Kept as parsed, since the rules read each field many times.
            checked = checked_requests(new).persist()
            _write_batch(join_series(attempts_by_minute(checked)), f"{out}/series", batch_id)
            checked.unpersist()

    writer = requests.writeStream.foreachBatch(write).option(
        "checkpointLocation", f"{out}/_checkpoints/payments")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def payments_so_far(spark: SparkSession, out: str) -> DataFrame:
    """One row per payment of the stream so far: its earliest attempt (request_seq, received_at), the
    number of attempts, and the rules' probability, risk level and decision."""
    return join_series(read_output(spark, f"{out}/series", SERIES)).select(
        "request_seq", F.timestamp_micros("first_at").alias("received_at"), "attempts", *RESULT)
