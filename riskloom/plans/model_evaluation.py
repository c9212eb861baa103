"""Evaluation of a logged model version against the fraud labels.

Pairs are (label, score): the ledger label of each seq joined with the version's logged
probability, keeping seqs with a non-null probability. Both sides are de-duplicated on seq, so
the join reuses their hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import evaluation as ev
from riskloom.operators.training import stratified_split as split_rows
from riskloom.session import cut_lineage
from riskloom.sources.tables import ledger, version_scores

EVAL_VERSION = "v1.1.0"


def labelled_pairs(spark: SparkSession, root: str, version: str = EVAL_VERSION) -> DataFrame:
    """(seq, label, score) for every seq with a non-null logged probability of ``version``."""
    labels = ledger(spark, root, ["isFraud"])
    scores = version_scores(spark, root, version).filter(F.col("probability").isNotNull())
    return labels.join(scores, "seq").select(
        "seq", F.col("isFraud").alias("label"), F.col("probability").alias("score"))


def confusion_matrix(spark: SparkSession, root: str, version: str = EVAL_VERSION,
                     threshold: float = 0.5) -> DataFrame:
    return ev.confusion_counts(labelled_pairs(spark, root, version), threshold)


def threshold_metrics(spark: SparkSession, root: str, version: str = EVAL_VERSION,
                      threshold: float = 0.5) -> DataFrame:
    return ev.threshold_metrics(labelled_pairs(spark, root, version), threshold)


def classification_report(spark: SparkSession, root: str, version: str = EVAL_VERSION) -> DataFrame:
    return ev.classification_report(labelled_pairs(spark, root, version))


def threshold_sweep(spark: SparkSession, root: str, version: str = EVAL_VERSION) -> DataFrame:
    return ev.threshold_sweep(labelled_pairs(spark, root, version))


def best_grid_threshold(spark: SparkSession, root: str, version: str = EVAL_VERSION) -> DataFrame:
    return ev.best_grid_threshold(ev.threshold_sweep(labelled_pairs(spark, root, version)))


def roc_curve(spark: SparkSession, root: str, version: str = EVAL_VERSION) -> DataFrame:
    return ev.roc_curve(labelled_pairs(spark, root, version))


def roc_auc(spark: SparkSession, root: str, version: str = EVAL_VERSION) -> DataFrame:
    return ev.roc_auc(labelled_pairs(spark, root, version))


def pr_curve(spark: SparkSession, root: str, version: str = EVAL_VERSION) -> DataFrame:
    return ev.pr_curve(labelled_pairs(spark, root, version))


def average_precision(spark: SparkSession, root: str, version: str = EVAL_VERSION) -> DataFrame:
    return ev.average_precision(labelled_pairs(spark, root, version))


def best_curve_threshold(spark: SparkSession, root: str, version: str = EVAL_VERSION) -> DataFrame:
    return ev.best_curve_threshold(ev.pr_curve(labelled_pairs(spark, root, version)))


def evaluate_pairs(pairs: DataFrame, seed: int = 42) -> DataFrame:
    """Tune on validation and test as training does: stratified split of the pairs, the best
    grid threshold on validation, then counts, precision, recall, F1, ROC-AUC and average
    precision on test at that threshold."""
    split = split_rows(pairs.withColumnRenamed("label", "isFraud"), seed=seed) \
        .withColumnRenamed("isFraud", "label")
    # Validation and test both read the split; keep one copy instead of recomputing it.
    split = cut_lineage(split)
    val = split.filter(F.col("split") == "validation")
    test = split.filter(F.col("split") == "test")
    best = ev.best_grid_threshold(ev.threshold_sweep(val))
    t = best.select("threshold").scalar()
    counts = ev.metrics_from_counts(ev.confusion_counts(test, t))
    auc = ev.roc_auc(test).select("roc_auc").scalar()
    ap = ev.average_precision(test).select("pr_auc").scalar()
    return counts.select(
        t.alias("threshold"), "tn", "fp", "fn", "tp", "precision", "recall", "f1",
        auc.alias("roc_auc"), ap.alias("pr_auc"))


def evaluate_model_version(spark: SparkSession, root: str, version: str = EVAL_VERSION) -> DataFrame:
    return evaluate_pairs(labelled_pairs(spark, root, version))
