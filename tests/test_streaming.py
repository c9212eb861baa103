"""Streams equal batches, and a restart from the checkpoint neither repeats nor skips rows."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from riskloom.plans.streams import stream_score_requests_ml
from riskloom.session import run_dir
from riskloom.sources import requests as rq
from riskloom.sources.tables import model_cards, requests
from riskloom.streaming import requests as st


@pytest.fixture(scope="module")
def landing(small):
    """A private landing folder holding a copy of the small request table."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(os.path.join(small, "transfer_requests.parquet"), folder)
    shutil.copy(os.path.join(small, "model_cards.parquet"), folder)
    return folder


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_equals_batch_and_restart_adds_nothing(spark, landing):
    out = run_dir(spark, "test-stream")
    st.start_scoring(spark, landing, out).awaitTermination()
    streamed = st.read_output(spark, f"{out}/scored")
    batch = st.score_requests(requests(spark, landing))
    cols = ["request_seq", "transaction_id", "fraud_probability", "risk_level", "decision", "score"]
    assert _rows(streamed, cols) == _rows(batch, cols)
    assert streamed.count() == streamed.select("request_seq").distinct().count()
    st.start_scoring(spark, landing, out).awaitTermination()
    assert st.read_output(spark, f"{out}/scored").count() == streamed.count()
    quarantined = st.read_output(spark, f"{out}/quarantine")
    audit = st.read_output(spark, f"{out}/audit")
    accepted = rq.record_contract(requests(spark, landing)).filter("accepted").count()
    assert quarantined.count() + accepted == audit.count()
    assert quarantined.filter(F.size("violations") == 0).count() == 0


def test_metrics_state_matches_batch(spark, landing):
    out = run_dir(spark, "test-metrics")
    st.start_metrics(spark, landing, out).awaitTermination()
    got = spark.read.parquet(f"{out}/metrics").first()
    want = st.score_requests(requests(spark, landing)).agg(
        F.count("*").alias("total_predictions"),
        F.count_if(F.col("risk_level") == "HIGH").alias("high_risk_count"),
        F.avg((F.col("risk_level") == "HIGH").cast("int")).alias("alert_rate"),
        F.avg("fraud_probability").alias("avg_probability")).first()
    assert got.total_predictions == want.total_predictions
    assert got.high_risk_count == want.high_risk_count
    assert got.avg_probability == pytest.approx(want.avg_probability)
    st.start_metrics(spark, landing, out).awaitTermination()
    assert spark.read.parquet(f"{out}/metrics").first().total_predictions == want.total_predictions


def test_model_refresh_picks_latest_published_card(spark, landing):
    out = run_dir(spark, "test-refresh")
    st.start_model_refresh(spark, landing, out).awaitTermination()
    got = {r.request_seq: r.model_version for r in st.read_output(spark, f"{out}/stamped").collect()}
    cards = sorted((r.published_at, r.model_version) for r in model_cards(spark, landing).collect())
    accepted = rq.record_contract(requests(spark, landing)).filter("accepted")
    for r in accepted.select("request_seq", "received_at").collect():
        live = [v for p, v in cards if p <= r.received_at]
        assert got[r.request_seq] == (live[-1] if live else None)


def test_restart_picks_up_only_new_files(spark, small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = os.path.join(folder, "transfer_requests.parquet")
    raw = spark.read.parquet(os.path.join(small, "transfer_requests.parquet"))
    first = raw.filter("request_seq % 2 = 0")
    first.write.parquet(table)
    out = run_dir(spark, "test-incremental")
    st.start_scoring(spark, folder, out).awaitTermination()
    after_first = st.read_output(spark, f"{out}/scored").count()
    # The other half, with copies of the first: many of its requests are days older.
    later = raw.filter("request_seq % 2 = 1").union(first.limit(20))
    later.write.mode("append").parquet(table)
    st.start_scoring(spark, folder, out).awaitTermination()
    scored = st.read_output(spark, f"{out}/scored")
    assert scored.count() == scored.select("request_seq").distinct().count()
    want = st.score_requests(first.unionByName(later).dropDuplicates(["request_seq"])).count()
    assert after_first < scored.count() == want


def test_old_requests_that_land_late_are_all_counted(spark, small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = os.path.join(folder, "transfer_requests.parquet")
    raw = spark.read.parquet(os.path.join(small, "transfer_requests.parquet"))
    middle = raw.approxQuantile("request_seq", [0.5], 0.0)[0]
    out = run_dir(spark, "test-late")
    for half in (raw.filter(F.col("request_seq") > middle), raw.filter(F.col("request_seq") <= middle)):
        half.write.mode("append").parquet(table)
        st.start_scoring(spark, folder, out).awaitTermination()
        st.start_metrics(spark, folder, out).awaitTermination()
    assert st.read_output(spark, f"{out}/audit").count() == raw.select("request_seq").distinct().count()
    want = st.score_requests(raw.dropDuplicates(["request_seq"])).count()
    assert st.read_output(spark, f"{out}/scored").count() == want
    assert spark.read.parquet(f"{out}/metrics").first().total_predictions == want


def test_without_a_saved_model_the_rules_decide(spark, landing):
    rows = stream_score_requests_ml(spark, landing, bundle=run_dir(spark, "no-model")).collect()
    rules = {r.request_seq: r for r in st.score_requests(requests(spark, landing)).collect()}
    assert len(rows) == len(rules) > 0
    for r in rows:
        assert (r.method, r.decision, r.fraud_probability, r.model_version, r.features_used) == (
            "rule_based", rules[r.request_seq].decision, rules[r.request_seq].fraud_probability, None, 0)
