"""Data-quality checks and profiles of the transfer ledger. They only report; no row is dropped.

Every check is an aggregate that Spark combines map-side, and several checks share one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.config import KNOWN_TYPES, TRAINING_COLUMNS
from riskloom.functions.numeric import no_nan

MISMATCH_TOLERANCE = 0.01
MISMATCH_ISSUE_RATE = 0.10

TYPE_NAMES = {
    T.IntegerType: "int", T.LongType: "bigint", T.DoubleType: "double", T.StringType: "string",
    T.TimestampType: "timestamp", T.FloatType: "float", T.ShortType: "smallint",
    T.ByteType: "tinyint", T.BooleanType: "boolean", T.TimestampNTZType: "timestamp_ntz",
}
TYPE_WIDTHS = {"int": 4, "bigint": 8, "double": 8, "timestamp": 8, "float": 4, "smallint": 2,
               "tinyint": 1, "boolean": 1, "timestamp_ntz": 8}

FLOAT_MAX = 3.4028234663852886e38
INTEGER_RANGES = (("tinyint", -128, 127), ("smallint", -32768, 32767),
                  ("int", -2147483648, 2147483647))


def type_name(dt: T.DataType) -> str:
    return TYPE_NAMES.get(type(dt), dt.simpleString())


def is_invalid_type(c="type"):
    col = F.col(c) if isinstance(c, str) else c
    return ~F.coalesce(col.isin(*KNOWN_TYPES), F.lit(False))


def invalid_types(df: DataFrame) -> DataFrame:
    """Distinct type values, null included, that are not exactly one of the five types."""
    return df.select("type").filter(is_invalid_type()).distinct()


def missing_value(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """(column, null_count) for every column, in table order, counting null and NaN."""
    counts = df.select(*[F.count_if(missing_value(f)).alias(f.name) for f in df.schema.fields])
    pairs = ", ".join(f"'{f.name}', `{f.name}`" for f in df.schema.fields)
    return counts.selectExpr(f"stack({len(df.columns)}, {pairs}) as (column, null_count)")


def mismatch_flag():
    """Sender ledger does not add up: abs(old - new - amount) > 0.01; null or NaN never counts."""
    diff = no_nan("oldbalanceOrg") - no_nan("newbalanceOrig") - no_nan("amount")
    return F.coalesce(F.abs(diff) > MISMATCH_TOLERANCE, F.lit(False))


def ledger_consistency(df: DataFrame) -> DataFrame:
    stats = df.select(F.count_if(mismatch_flag()).alias("mismatch_count"),
                      F.count(F.lit(1)).alias("row_count"))
    rate = F.try_divide(F.col("mismatch_count"), F.col("row_count"))
    return stats.select("mismatch_count", "row_count", rate.alias("mismatch_rate"),
                        F.coalesce(rate > MISMATCH_ISSUE_RATE, F.lit(False)).alias("issue"))


def label_presence(df: DataFrame) -> DataFrame:
    rate = F.avg(F.col("isFraud").cast("double"))
    return df.select(rate.alias("fraud_rate")).select(
        "fraud_rate", (F.col("fraud_rate") == 0).alias("no_fraud"))


def negative_amounts(df: DataFrame) -> DataFrame:
    return df.select(F.count_if(no_nan("amount") < 0).alias("negative_count"))


def validation_report(df: DataFrame) -> DataFrame:
    """The training-data checks in order; one row per check that fires, none when valid.

    1 missing_columns, 2 invalid_types, 3 negative_amounts, 4 null_values, 5 no_fraud,
    6 ledger_mismatch. The schema check runs first; value checks run only on present columns.
    """
    spark = df.sparkSession
    missing = [c for c in TRAINING_COLUMNS if c not in df.columns]
    schema = "check_no int, check string, count bigint, detail array<string>"
    parts = []
    if missing:
        parts.append(spark.createDataFrame(
            [(1, "missing_columns", len(missing), missing)], schema))
    cols = set(df.columns)
    if "type" in cols:
        bad = invalid_types(df).select(F.coalesce(F.col("type"), F.lit("null")).alias("v"))
        parts.append(bad.agg(F.count(F.lit(1)).alias("count"),
                             F.sort_array(F.collect_list("v")).alias("detail"))
                     .filter(F.col("count") > 0)
                     .select(F.lit(2).alias("check_no"), F.lit("invalid_types").alias("check"),
                             "count", "detail"))
    value_aggs = []
    if "amount" in cols:
        value_aggs.append(F.count_if(no_nan("amount") < 0).alias("neg"))
    if "isFraud" in cols:
        value_aggs.append(F.avg(F.col("isFraud").cast("double")).alias("fraud_rate"))
    if {"oldbalanceOrg", "newbalanceOrig", "amount"} <= cols:
        value_aggs.append(F.count_if(mismatch_flag()).alias("mismatch"))
    value_aggs.append(F.count(F.lit(1)).alias("rows"))
    value_aggs += [F.count_if(missing_value(f)).alias(f"null_{i}")
                   for i, f in enumerate(df.schema.fields)]
    stats = df.select(*value_aggs)
    null_cols = F.array_compact(F.array(*[
        F.when(F.col(f"null_{i}") > 0, F.lit(f.name)) for i, f in enumerate(df.schema.fields)]))
    if "amount" in cols:
        parts.append(stats.filter(F.col("neg") > 0).select(
            F.lit(3).alias("check_no"), F.lit("negative_amounts").alias("check"),
            F.col("neg").alias("count"), F.array().cast("array<string>").alias("detail")))
    parts.append(stats.select(null_cols.alias("detail")).filter(F.size("detail") > 0).select(
        F.lit(4).alias("check_no"), F.lit("null_values").alias("check"),
        F.size("detail").cast("long").alias("count"), "detail"))
    if "isFraud" in cols:
        parts.append(stats.filter(F.col("fraud_rate") == 0).select(
            F.lit(5).alias("check_no"), F.lit("no_fraud").alias("check"),
            F.lit(0).cast("long").alias("count"), F.array().cast("array<string>").alias("detail")))
    if {"oldbalanceOrg", "newbalanceOrig", "amount"} <= cols:
        parts.append(stats.filter(F.try_divide(F.col("mismatch"), F.col("rows")) > MISMATCH_ISSUE_RATE).select(
            F.lit(6).alias("check_no"), F.lit("ledger_mismatch").alias("check"),
            F.col("mismatch").alias("count"), F.array().cast("array<string>").alias("detail")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("check_no").cast("int"), "check", F.col("count").cast("long"),
                      F.col("detail").cast("array<string>"))


def dataset_stats(df: DataFrame, total_columns: int | None = None) -> DataFrame:
    """One row of totals. ``df`` needs amount and isFraud only when ``total_columns`` is given."""
    a = no_nan("amount")
    return df.select(
        F.count(F.lit(1)).alias("total_transactions"),
        F.lit(total_columns or len(df.columns)).alias("total_columns"),
        F.sum("isFraud").cast("long").alias("fraud_count"),
        F.avg(F.col("isFraud").cast("double")).alias("fraud_rate"),
        F.sum(a).alias("total_amount"),
        F.avg(a).alias("avg_amount"),
        F.max(a).alias("max_amount"))


def type_counts(df: DataFrame) -> DataFrame:
    return (df.filter(F.col("type").isNotNull()).groupBy("type")
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("type")))


def _valid(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.nanvl(c, F.lit(None).cast(field.dataType))
    return c


def column_profile(df: DataFrame) -> DataFrame:
    """(column, data_type, distinct_count, logical_bytes) per column: exact distinct non-null
    values (NaN excluded) and UTF-8 bytes for strings or rows x width for fixed-width types."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_distinct(_valid(f)).alias(f"d{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.coalesce(F.sum(F.octet_length(F.col(f.name))), F.lit(0)).alias(f"b{i}"))
    stats = df.select(*aggs)
    rows = []
    for i, f in enumerate(fields):
        name = type_name(f.dataType)
        size = (F.col(f"b{i}") if isinstance(f.dataType, T.StringType)
                else F.col("_rows") * TYPE_WIDTHS.get(name, 8))
        rows.append(F.struct(F.lit(f.name).alias("column"), F.lit(name).alias("data_type"),
                             F.col(f"d{i}").cast("long").alias("distinct_count"),
                             size.cast("long").alias("logical_bytes")))
    return stats.select(F.inline(F.array(*rows)))


def _value_text(field: T.StructField):
    """A value as text that keeps distinct values distinct (0.0 and -0.0 are one value)."""
    v = _valid(field)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        v = F.when(v == 0, F.lit(0.0)).otherwise(v)
    return v.cast("string")


def approx_column_profile(df: DataFrame, lg_k: int = 14, exact_below: int = 1000) -> DataFrame:
    """(column, approx_distinct): one HyperLogLog sketch per column over the table unpivoted
    into (column, value) pairs, then an exact count for the columns the sketch puts below
    ``exact_below``, which are cheap to count exactly."""
    fields = df.schema.fields
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column"), _value_text(f).alias("value")) for f in fields
    ])).alias("p")).select("p.column", "p.value")
    # A DataSketches HLL sketch keeps one binary buffer per group (lg_k 14: about 0.8%
    # relative standard error), merged map-side like any aggregate.
    sketches = pairs.groupBy("column").agg(F.hll_sketch_agg("value", lg_k).alias("sketch"))
    approx = {r["column"]: r["n"] for r in sketches.select(
        "column", F.hll_sketch_estimate("sketch").alias("n")).collect()}
    small = [f for f in fields if approx.get(f.name, 0) <= exact_below]
    exact = {}
    if small:
        names = [f.name for f in small]
        exact = {r["column"]: r["n"] for r in pairs.filter(F.col("column").isin(*names))
                 .groupBy("column").agg(F.count_distinct("value").alias("n")).collect()}
    values = [(f.name, int(exact.get(f.name, approx.get(f.name, 0)))) for f in fields]
    return df.sparkSession.createDataFrame(values, "column string, approx_distinct bigint")


def narrow_types(df: DataFrame) -> DataFrame:
    """(column, from_type, to_type): the narrowest storage type per column from one pass of
    min, max, valid-value range and distinct counts."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            aggs += [F.min(c).alias(f"min{i}"), F.max(c).alias(f"max{i}")]
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            v = _valid(f)
            aggs += [F.count_if(v.isNotNull() & ~((v > -FLOAT_MAX) & (v < FLOAT_MAX))).alias(f"out{i}"),
                     F.count(v).alias(f"n{i}")]
        elif isinstance(f.dataType, T.StringType):
            aggs.append(F.count_distinct(c).alias(f"d{i}"))
    stats = df.select(*aggs)
    rows = []
    for i, f in enumerate(fields):
        name = type_name(f.dataType)
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            lo, hi = F.col(f"min{i}"), F.col(f"max{i}")
            to = F.when(lo.isNull(), F.lit(name))
            for tname, tmin, tmax in INTEGER_RANGES:
                to = to.when((lo > tmin) & (hi < tmax), F.lit(tname))
            to = to.otherwise(F.lit("bigint"))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            to = (F.when(F.col(f"n{i}") == 0, F.lit(name))
                  .when(F.col(f"out{i}") == 0, F.lit("float")).otherwise(F.lit("double")))
        elif isinstance(f.dataType, T.StringType):
            to = F.when((F.col(f"d{i}") > 0) & (F.try_divide(F.col(f"d{i}"), F.col("_rows")) < 0.5),
                         F.lit("category")).otherwise(F.lit("string"))
        else:
            to = F.lit(name)
        rows.append(F.struct(F.lit(f.name).alias("column"), F.lit(name).alias("from_type"),
                             to.alias("to_type")))
    return stats.select(F.inline(F.array(*rows)))
