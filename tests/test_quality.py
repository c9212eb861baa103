"""Profiles and schema narrowing against exact counts on small made-up tables."""

from pyspark.sql import functions as F

from riskloom.operators import quality
from riskloom.plans import ledger_quality
from riskloom.sources.tables import ledger, read_table
from tests.helpers import transfers


def test_approx_profile_close_to_exact(spark, small):
    df = read_table(spark, small, "transfers")
    approx = {r.column: r.approx_distinct for r in quality.approx_column_profile(df).collect()}
    exact = {r.column: r.distinct_count for r in quality.column_profile(df).collect()}
    for col, n in exact.items():
        if n <= 100:
            assert approx[col] == n, col
        else:
            assert abs(approx[col] - n) <= 0.05 * n, col


def test_narrow_types(spark):
    rows = [(1, 100, 3.5, "a", 2**40), (2, -5, None, "a", 7), (3, 126, 1e39, "b", 9)]
    df = spark.createDataFrame(rows, "k int, small int, big double, cat string, wide bigint")
    got = {r.column: r.to_type for r in quality.narrow_types(df).collect()}
    assert got == {"k": "tinyint", "small": "tinyint", "big": "double", "cat": "string",
                   "wide": "bigint"}
    edge = spark.createDataFrame([(127,), (0,)], "v int")
    assert quality.narrow_types(edge).first().to_type == "smallint"


def test_validation_report_on_clean_rows_is_empty(spark):
    df = transfers(spark, [(1, "PAYMENT", 10.0, 20.0, 10.0, 0.0, 0.0)]).withColumns(
        {"isFraud": F.lit(1), "transaction_id": F.lit("T1")})
    assert quality.validation_report(df).count() == 0


def test_distinct_values_are_counted_in_small_portions(spark, small):
    rows = ledger(spark, small, rows_per_task=50)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == ledger(spark, small).count() and max(sizes) < 100
    whole, dealt = (ledger_quality.column_profile(spark, small, rows_per_task=n) for n in (10**9, 50))
    assert sorted(whole.collect()) == sorted(dealt.collect())
