"""Streamed scoring requests with the ledger history of their accounts.

The ledger's transfers are added up once by account and instant, in folders by the account's hash. A
micro-batch reads only the folders of its own accounts, and takes the totals before each request's
arrival from them. So a request gets the same history whenever it comes, and a batch costs as much as
its accounts have history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.histories import TOTALS, known_history, moments, totals_before
from riskloom.session import cut_lineage
from riskloom.sources.tables import ledger
from riskloom.streaming.requests import (
    _file_system, _write_batch, checked_requests, read_table_stream, unseen_requests,
)

ENRICHED_COLUMNS = ("request_seq", "received_at", "orig_txn_count", "orig_avg_amount", "orig_fraud_ratio",
                    "transactions_last_24h", "dest_txn_count", "dest_avg_amount")
SIDES = (("nameOrig", "orig", (24,)), ("nameDest", "dest", ()))
#: Folders of the history; each then holds a fixed share of the accounts.
FOLDERS = 64


def _folder_of(account: str):
    return F.pmod(F.xxhash64(account), F.lit(FOLDERS)).cast("int")


def write_histories(spark: SparkSession, root: str, target: str) -> None:
    """The ledger added up by account and instant, for both sides of a transfer. A finished copy is
    kept, so a restarted stream goes on with the history it began with."""
    for account, side, _ in SIDES:
        fs, done = _file_system(spark, f"{target}/{side}/_SUCCESS")
        if not fs.exists(done):
            rows = moments(ledger(spark, root, ("received_at", account, "amount", "isFraud")), account)
            (rows.withColumn("folder", _folder_of("account")).repartition("folder", F.pmod(F.hash("at"), F.lit(8)))
             .write.mode("overwrite").partitionBy("folder").parquet(f"{target}/{side}"))


def enriched(requests: DataFrame, histories: str) -> DataFrame:
    """Accepted requests (with request_seq, received_at, nameOrig, nameDest) with their history."""
    spark, out = requests.sparkSession, requests
    for account, side, windows in SIDES:
        asked = requests.filter(F.col(account).isNotNull()).select(
            F.col(account).alias("account"), F.unix_micros("received_at").alias("at"))
        folders = [r[0] for r in asked.select(_folder_of("account")).distinct().collect()]
        schema = f"account string, at long, {', '.join(f'{c} {t}' for c, t in TOTALS.items())}, folder int"
        history = (spark.read.schema(schema).parquet(f"{histories}/{side}")
                   .filter(F.col("folder").isin(folders)).drop("folder")
                   .join(asked.select("account").distinct(), "account", "left_semi"))
        out = known_history(out, totals_before(history, asked, windows), account, side, windows,
                            with_fraud=side == "orig")
    return out.select(*ENRICHED_COLUMNS)


def start_enrichment(spark: SparkSession, root: str, out: str, available_now: bool = True):
    """Write every accepted request once, with its accounts' history, below ``out``/enriched."""
    write_histories(spark, root, f"{out}/_histories")
    requests = read_table_stream(spark, root, "transfer_requests")

    def write(batch: DataFrame, batch_id: int) -> None:
        with unseen_requests(batch, out, "enrichment", batch_id) as new:
            # Each step below reads the requests again, and a filter on the verdict would parse a body
            # once for every check. So the verdicts are written down first.
            checked = cut_lineage(checked_requests(new).select(
                "request_seq", "received_at", "nameOrig", "nameDest", "accepted"))
            _write_batch(enriched(checked.filter("accepted").drop("accepted"), f"{out}/_histories"), f"{out}/enriched", batch_id)

    writer = requests.writeStream.foreachBatch(write).option(
        "checkpointLocation", f"{out}/_checkpoints/enrichment")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
