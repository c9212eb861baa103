"""Exact stratified split, class weights, model training and bundles, feature state."""

import pytest
from pyspark.sql import functions as F

from riskloom.config import tuning_grid
from riskloom.plans import training as plans
from riskloom.session import run_dir
from riskloom.sources.tables import ledger


@pytest.fixture(scope="module")
def bundle(spark, medium):
    path, card = plans.train_and_publish(spark, medium, path=run_dir(spark, "test-bundle"))
    return path, card.first()


def test_trained_model_quality_and_card(bundle):
    _, card = bundle
    assert card.roc_auc > 0.8
    for m in ("precision", "recall", "f1", "roc_auc", "pr_auc"):
        assert 0.0 <= card[m] <= 1.0
    assert card.optimal_threshold in tuning_grid()
    assert len(card.features) == 25


def test_full_training_table_has_71_features(spark, small):
    from riskloom.operators.features import feature_columns, training_features
    table = training_features(ledger(spark, small))
    assert len(feature_columns(table)) == 71
    assert table.count() == ledger(spark, small, []).count()


def test_fitting_reads_small_portions(spark, small):
    whole = plans.split_ledger(spark, small)
    dealt = plans.split_ledger(spark, small, rows_per_task=50)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == whole.count() and max(sizes) < 100
    assert sorted(dealt.select("seq", "split").collect()) == sorted(whole.select("seq", "split").collect())


def test_fitting_reads_small_portions_of_a_ledger_with_few(spark, tmp_path):
    rows = spark.range(1000).selectExpr(
        "id AS seq", "int(id % 50 = 0) AS isFraud", "int(id) AS step", "'TRANSFER' AS type", "double(id) AS amount",
        *[f"0D AS {c}" for c in ("oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")])
    rows.write.parquet(f"{tmp_path}/transfers.parquet")
    dealt = plans.split_ledger(spark, str(tmp_path), rows_per_task=500)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 500
