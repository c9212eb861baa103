"""Ledger loading: typed CSV reads by name, exact samples, first-N scans, the processed copy."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from riskloom.sources import ingest
from riskloom.sources.tables import ledger


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "ledger.csv")
    with open(path, "w") as f:
        f.write(text)
    return path


def test_csv_typed_by_name_keeps_nulls_nan_and_padding(spark):
    # Columns deliberately out of the declared order.
    path = _write('amount,seq,type,nameOrig,step\n'
                  '12.5,1," TRANSFER ",C1,3\n'
                  ',2,,"",4\n'
                  'NaN,3,payment,C3,5\n')
    got = {r.seq: r for r in ingest.read_csv_typed(spark, path).collect()}
    assert ingest.read_csv_typed(spark, path).schema["seq"].dataType.simpleString() == "bigint"
    assert got[1].type == " TRANSFER " and got[1].amount == 12.5 and got[1].step == 3
    assert got[2].amount is None and got[2].type is None and got[2].nameOrig == ""
    assert got[3].amount != got[3].amount


def test_csv_falls_back_to_inferred_types(spark):
    path = _write("seq,amount\n1,abc\n2,3.5\n")
    df = ingest.read_csv_typed(spark, path)
    assert df.schema["amount"].dataType.simpleString() == "string"


def test_missing_csv_is_an_error(spark):
    with pytest.raises(AnalysisException):
        ingest.read_csv_typed(spark, "/tmp/does-not-exist-riskloom/ledger.csv").count()


def test_sample_is_exact_and_reproducible(spark, small):
    rows = ledger(spark, small, ["amount"])
    total = rows.count()
    a = ingest.sample_exact(rows, 100, seed=42)
    b = ingest.sample_exact(rows, 100, seed=42)
    ids_a = sorted(r.seq for r in a.collect())
    assert len(ids_a) == 100 == len(set(ids_a))
    assert ids_a == sorted(r.seq for r in b.collect())
    assert ids_a != sorted(r.seq for r in ingest.sample_exact(rows, 100, seed=7).collect())
    assert ingest.sample_exact(rows, total + 5).count() == total


def test_first_rows_large_path_matches_sort(spark, small, monkeypatch):
    rows = ledger(spark, small, ["amount"])
    want = [r.seq for r in rows.orderBy("seq").limit(300).collect()]
    monkeypatch.setattr(ingest, "TOP_K_LIMIT", 10)
    got = sorted(r.seq for r in ingest.first_rows(rows, ["seq"], 300).collect())
    assert got == want


def test_processed_copy_is_written_then_reused(spark, small):
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "processed")
    source = os.path.join(small, "transfers.parquet")
    first = ingest.load_ledger(spark, source, target)
    assert os.path.isdir(target)
    n = first.count()
    assert n == first.select("seq").distinct().count()
    again = ingest.load_ledger(spark, source, target)
    assert again.count() == n
    assert again.filter(F.col("seq").isNull()).count() == 0


def test_processed_copy_follows_a_growing_ledger(spark, small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.read.parquet(os.path.join(small, "transfers.parquet")).dropDuplicates(["seq"])
    source, target = os.path.join(folder, "transfers.parquet"), os.path.join(folder, "processed")
    for part in (0, 1):
        rows.filter(F.col("seq") % 2 == part).write.mode("append").parquet(source)
        got = ingest.load_ledger(spark, source, target).count()
        assert got == spark.read.parquet(source).count()
        assert len([f for f in os.listdir(target) if not f.startswith(".")]) == 2  # one copy, one note
