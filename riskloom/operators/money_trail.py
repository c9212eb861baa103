"""Stolen money followed from transfer to transfer, to every account that it may have reached.

Whatever leaves one account in one hour has the same past, so the search visits pairs of account and
hour, each of them once, however many transfers they hold. Each round takes the money one transfer
further. What a round found is written down and read by the next, so plans stay short and a lost
executor costs a read.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import no_nan
from riskloom.session import ROWS_PER_TASK, cut_lineage, run_dir, spread

FOLLOW_HOURS = 24
#: Up to this many pairs of account and hour are broadcast (names of accounts, so some ten megabytes).
BROADCAST_ROWS = 500_000
PASSED = "account string, step int, payee string, source long"


def _by_place(reached: DataFrame, rows: int) -> DataFrame:
    """``reached``, made of ``rows`` pairs of account and hour, ready to be joined. Left to itself, Spark
    judges it by the files it comes from, which hold an arrival once and not once for each hour."""
    return F.broadcast(reached) if rows <= BROADCAST_ROWS else reached.hint("merge")


def payments(transfers: DataFrame) -> DataFrame:
    """seq, step, isFraud, and who pays whom: a CASH_IN takes money from nameDest to nameOrig, all
    else the other way. Amounts that are null, NaN or not above 0 move nothing."""
    reverse = F.coalesce(F.col("type") == "CASH_IN", F.lit(False))
    return transfers.filter(no_nan("amount") > 0).select(
        "seq", "step", "isFraud", F.when(reverse, F.col("nameDest")).otherwise(F.col("nameOrig")).alias("payer"),
        F.when(reverse, F.col("nameOrig")).otherwise(F.col("nameDest")).alias("payee"))


def money_trail(transfers: DataFrame, hours: int = FOLLOW_HOURS, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Every transfer that may have moved stolen money: seq, hops (transfers after the fraud in the
    shortest chain; 0 for a fraud), source_seq (the smallest fraud that starts such a chain), account
    (who was paid).

    A chain goes on with what leaves the paid account in the same hour or up to ``hours`` later. Null
    and empty names connect nothing."""
    spark, target = transfers.sparkSession, run_dir(transfers.sparkSession, "money-trail")
    rows = cut_lineage(payments(transfers))
    place = ["account", "step"]
    named = rows.filter("payer != '' and payee != ''").select(F.col("payer").alias("account"), "step", "payee")
    # By payee too, as one account can send most of an hour's transfers.
    moves = cut_lineage(spread(named, [*place, "payee"], rows.count(), rows_per_task).distinct())

    def passed(first: int, last: int) -> DataFrame:
        return spark.read.schema(PASSED).parquet(*[f"{target}/hops={n}" for n in range(first, last + 1)])

    rows.filter("isFraud = 1 and payee != ''").select(
        F.col("payer").alias("account"), "step", "payee", F.col("seq").alias("source")).write.parquet(f"{target}/hops=0")
    places = 0
    for hops in count(1):
        before = passed(hops - 1, hops - 1)
        arrived = before.count() * (hours + 1)
        if not arrived:
            break
        places += arrived
        reached = before.select(
            F.col("payee").alias("account"), F.explode(F.sequence("step", F.col("step") + hours)).alias("step"),
            "source").groupBy(*place).agg(F.min("source").alias("source"))
        onward = moves.join(_by_place(reached, arrived), place)
        if hops > 1:
            onward = onward.join(passed(1, hops - 1).select(*place).distinct(), place, "left_anti")
        onward.select("account", "step", "payee", "source").write.parquet(f"{target}/hops={hops}")

    # Frauds start chains of their own; all else takes over what is known of its account and hour.
    # Payments to no one are no moves, but they too can carry stolen money out of an account.
    arrivals = spark.read.schema(f"{PASSED}, hops int").parquet(target).filter("payee != ''").select(
        F.col("payee").alias("payer"), F.explode(F.sequence("step", F.col("step") + hours)).alias("step"),
        (F.col("hops") + 1).alias("hops"), "source")
    nearest = arrivals.groupBy("payer", "step").agg(F.min(F.struct("hops", "source")).alias("found"))
    fraud = F.col("isFraud") == 1
    return (rows.join(_by_place(nearest, places), ["payer", "step"], "left").filter(fraud | F.col("found").isNotNull())
            .select("seq", F.when(fraud, 0).otherwise(F.col("found.hops")).cast("int").alias("hops"),
                    F.when(fraud, F.col("seq")).otherwise(F.col("found.source")).alias("source_seq"),
                    F.col("payee").alias("account")))
