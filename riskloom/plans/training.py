"""Training jobs: the exact stratified split, class weights, feature state, the full 71-column
training table, model fitting with MLlib, threshold tuning, and published bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_SEED, RAW_NUMERIC_COLUMNS, SERVING_FEATURES
from riskloom.functions.numeric import no_nan
from riskloom.functions.row_features import amount_category
from riskloom.operators import encoding
from riskloom.operators import evaluation as ev
from riskloom.operators import training as tr
from riskloom.operators.features import training_features
from riskloom.operators.smote import (
    NEIGHBOURS, SMOTE_FEATURES, coerce_features, possible_neighbours, smote,
)
from riskloom.session import ROWS_PER_TASK, cut_lineage, run_dir, spread
from riskloom.sources.tables import ledger, read_table

TRAIN_COLUMNS = ("isFraud", "step", "type", "amount", "oldbalanceOrg", "newbalanceOrig",
                 "oldbalanceDest", "newbalanceDest")
DEFAULT_MODEL = "xgboost"
N_ESTIMATORS = 40
MAX_DEPTH = 5
#: Above this many fraud rows, twice as many neighbours are acceptable in oversampling.
MANY_FRAUDS = 10_000


def stratified_split(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every seq in train, validation or test, with exact sizes inside each label."""
    return tr.stratified_split(ledger(spark, root, ["isFraud"]), seed=seed).select(
        "seq", "isFraud", "split")


def split_ledger(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                 rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The labelled ledger with its split, cut from its lineage in the shared folder: it feeds
    fitting, tuning and testing, which should all see the same rows without recomputing.

    Fitting caches its rows and reads them again for every level of every tree, so their portions are
    kept small however large the ledger is."""
    split = tr.stratified_split(ledger(spark, root, TRAIN_COLUMNS, rows_per_task), seed=seed)
    delivered = read_table(spark, root, "transfers").count()
    return cut_lineage(spread(split, "seq", delivered, rows_per_task))


def smote_oversample(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                     rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The train split balanced with synthetic fraud rows interpolated between each fraud row
    and one of its five nearest fraud neighbours."""
    rows = ledger(spark, root, TRAIN_COLUMNS, rows_per_task)
    train = tr.stratified_split(rows, seed=seed).filter(F.col("split") == "train")
    out = smote(train, seed=seed)
    return out.select("seq", "synthetic", "isFraud", *SMOTE_FEATURES)


def smote_oversample_exact_check(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                                 output: str | None = None) -> DataFrame:
    """For each fraud row of the train split, the neighbours that oversampling may use, those that it
    used, and how many synthetic rows start from it.

    Every synthetic row goes to a table below ``output`` with the rows it lies between (src_id, nb_id) and
    its position between them (u)."""
    rows = ledger(spark, root, TRAIN_COLUMNS, ROWS_PER_TASK)
    train = cut_lineage(tr.stratified_split(rows, seed=seed).filter(F.col("split") == "train"))
    target = output or run_dir(spark, "synthetic-frauds")
    smote(train, seed=seed, keep_sources=True).filter("synthetic").write.parquet(target)
    frauds = coerce_features(train.filter("isFraud = 1")).select("seq", *SMOTE_FEATURES)
    k = NEIGHBOURS if frauds.count() <= MANY_FRAUDS else 2 * NEIGHBOURS
    used = spark.read.parquet(target).groupBy(F.col("src_id").alias("seq")).agg(
        F.array_sort(F.collect_set("nb_id")).alias("used"), F.count(F.lit(1)).alias("synthetic_rows"))
    return possible_neighbours(frauds, k=k).join(used, "seq", "left").select(
        "seq", "nearer", "tied", F.coalesce("used", F.array().cast("array<bigint>")).alias("used"),
        F.coalesce("synthetic_rows", F.lit(0)).alias("synthetic_rows"))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """The weights of the train split, which follow from its size in each label."""
    return tr.class_weights(tr.split_sizes(ledger(spark, root, ["isFraud"])), rows="_train_n")


def _feature_rows(split: DataFrame, mean, std) -> DataFrame:
    return tr.model_inputs(tr.coerce_numbers(split), mean, std, keep=("seq", "isFraud", "split"))


def train_amount_stats(split: DataFrame) -> tuple[float, float]:
    """Mean and sample std of valid train amounts, fixed into the card for serving."""
    row = split.filter(F.col("split") == "train").select(
        F.avg(no_nan("amount")).alias("m"), F.stddev_samp(no_nan("amount")).alias("s")).first()
    return float(row["m"] or 0.0), float(row["s"] or 0.0)


def fit_on_split(spark: SparkSession, root: str, model_type: str,
                 n_estimators: int = N_ESTIMATORS, max_depth: int = MAX_DEPTH):
    """(model, feature rows, amount mean, amount std, fit seconds) for ``model_type``."""
    tr.classifier(model_type, n_estimators, max_depth, DEFAULT_SEED)
    split = split_ledger(spark, root)
    mean, std = train_amount_stats(split)
    rows = _feature_rows(split, mean, std)
    train = rows.filter(F.col("split") == "train")
    model, seconds = tr.timed_fit(train, list(SERVING_FEATURES), model_type=model_type,
                                  n_estimators=n_estimators, max_depth=max_depth)
    return model, rows, mean, std, seconds


def train_boosted_trees(spark: SparkSession, root: str, model_type: str = DEFAULT_MODEL) -> DataFrame:
    """Boosted trees fitted on the train split; fraud probability of every test seq."""
    if model_type not in tr.BOOSTED_TYPES:
        raise ValueError(f"{model_type!r} is not a boosted-tree model type")
    model, rows, *_ = fit_on_split(spark, root, model_type)
    test = rows.filter(F.col("split") == "test")
    return tr.fraud_probability(model, test).select("seq", "probability")


def train_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """A weighted random forest fitted on the train split; probability of every test seq."""
    model, rows, *_ = fit_on_split(spark, root, "random_forest")
    test = rows.filter(F.col("split") == "test")
    return tr.fraud_probability(model, test).select("seq", "probability")


def train_and_publish(spark: SparkSession, root: str, path: str | None = None,
                      model_type: str = DEFAULT_MODEL) -> tuple[str, DataFrame]:
    """Fit, tune the threshold on validation, test, and publish the bundle; returns the bundle
    path and the one-row card."""
    model, rows, mean, std, seconds = fit_on_split(spark, root, model_type)
    val = tr.fraud_probability(model, rows.filter(F.col("split") == "validation"))
    val_pairs = val.select(F.col("isFraud").alias("label"), F.col("probability").alias("score"))
    threshold = ev.best_grid_threshold(ev.threshold_sweep(val_pairs)).first()["threshold"]
    test = tr.fraud_probability(model, rows.filter(F.col("split") == "test"))
    test_pairs = cut_lineage(
        test.select(F.col("isFraud").alias("label"), F.col("probability").alias("score")))
    m = ev.metrics_from_counts(ev.confusion_counts(test_pairs, threshold)).first()
    auc = ev.roc_auc(test_pairs).first()["roc_auc"]
    ap = ev.average_precision(test_pairs).first()["pr_auc"]
    size = rows.select(F.count(F.lit(1)).alias("n"), F.avg("isFraud").alias("r")).first()
    card = tr.ModelCard(
        model_type=model_type, features=list(SERVING_FEATURES), optimal_threshold=threshold,
        dataset_size=size["n"], fraud_rate=float(size["r"]), amount_mean=mean, amount_std=std,
        n_estimators=N_ESTIMATORS, max_depth=MAX_DEPTH, training_time=seconds,
        metrics={"precision": m["precision"], "recall": m["recall"], "f1": m["f1"],
                 "roc_auc": auc, "pr_auc": ap})
    target = path or run_dir(spark, "bundle")
    tr.save_bundle(spark, model, card, target)
    return target, card_frame(spark, card)


def card_frame(spark: SparkSession, card: tr.ModelCard) -> DataFrame:
    m = card.metrics
    return spark.createDataFrame(
        [(card.model_type, card.features, float(card.optimal_threshold), int(card.dataset_size),
          float(card.fraud_rate), float(card.amount_mean), float(card.amount_std),
          m.get("precision"), m.get("recall"), m.get("f1"), m.get("roc_auc"), m.get("pr_auc"))],
        "model_type string, features array<string>, optimal_threshold double, "
        "dataset_size bigint, fraud_rate double, amount_mean double, amount_std double, "
        "precision double, recall double, f1 double, roc_auc double, pr_auc double")


def train_fraud_model(spark: SparkSession, root: str) -> DataFrame:
    """Train end to end and publish the bundle; returns its model card."""
    return train_and_publish(spark, root)[1]


_BUNDLES: dict[tuple[str, str], str] = {}


def published_bundle(spark: SparkSession, root: str) -> str:
    """Path of a bundle trained on ``root`` in this session, training one on first use."""
    key = (spark.sparkContext.applicationId, root)
    if key not in _BUNDLES:
        _BUNDLES[key] = train_and_publish(spark, root)[0]
    return _BUNDLES[key]


def top_features(spark: SparkSession, root: str) -> DataFrame:
    """The five most important inputs of the trained fraud model."""
    model, card = tr.load_bundle(spark, published_bundle(spark, root))
    return tr.top_features(spark, model, card.features)


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    """Type and amount band encoded by position among the ledger's sorted distinct values."""
    rows = ledger(spark, root, ["type", "amount"])
    t = F.coalesce(F.col("type"), F.lit(encoding.MISSING_TYPE))
    types = encoding.vocabulary(rows, t)
    bands = encoding.vocabulary(rows, amount_category())
    return rows.select("seq", encoding.encode(t, types).alias("type_encoded"),
                       encoding.encode(amount_category(), bands).alias("amount_category_encoded"))


def standard_scale(spark: SparkSession, root: str, state_path: str | None = None) -> DataFrame:
    """Raw numeric columns standardised with the ledger's mean and population std; the
    statistics are stored and the stored copy is what gets applied."""
    rows = ledger(spark, root, RAW_NUMERIC_COLUMNS)
    stats = encoding.fit_scaler(rows)
    target = state_path or run_dir(spark, "scaler")
    encoding.write_state(spark, encoding.state_rows([], [], stats, features=()), target)
    stored = encoding.unpack_state(encoding.read_state(spark, target))["scaler"]
    return encoding.apply_scaler(rows, stored).select("seq", *RAW_NUMERIC_COLUMNS)


def fitted_state(spark: SparkSession, root: str) -> list[tuple]:
    rows = ledger(spark, root, RAW_NUMERIC_COLUMNS + ("type",))
    types = encoding.vocabulary(rows, F.coalesce(F.col("type"), F.lit(encoding.MISSING_TYPE)))
    bands = encoding.vocabulary(rows, amount_category())
    return encoding.state_rows(types, bands, encoding.fit_scaler(rows))


def feature_state_roundtrip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the fitted feature state as Parquet and return it as reloaded."""
    target = path or run_dir(spark, "feature-state")
    encoding.write_state(spark, fitted_state(spark, root), target)
    return encoding.read_state(spark, target)


def build_training_features(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The full training feature table of the labelled ledger, in stage order, with the fitted
    feature state saved next to it."""
    target = path or run_dir(spark, "training-features")
    encoding.write_state(spark, fitted_state(spark, root), f"{target}/state")
    table = training_features(ledger(spark, root))
    first = [c for c in ("seq", "transaction_id", "received_at") if c in table.columns]
    table = table.select(*first, *[c for c in table.columns if c not in first])
    table.write.mode("overwrite").parquet(f"{target}/features")
    return spark.read.parquet(f"{target}/features")
