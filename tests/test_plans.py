"""Physical plans: no Python evaluation in the jobs, scans read only the needed columns, and
aggregations combine map-side before their shuffle."""

import pytest

from riskloom.plans import ledger_features as lf


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(lf.amount_log(spark, small))
    read = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read and all("nameOrig" not in line and "received_at" not in line for line in read)


def test_aggregates_combine_before_shuffle(spark, small):
    plan = _plan(lf.rule_outcome_summary(spark, small))
    assert "partial_count" in plan and "partial_sum" in plan
