"""Files that jobs write for others to read."""

import csv
import json
from pathlib import Path

from riskloom.plans import requests as rq


def test_requests_go_to_two_folders(spark, small, tmp_path):
    target = tmp_path / "requests"
    verdicts = rq.record_contract(spark, small, str(target)).collect()
    assert {p.name for p in Path(target).glob("accepted=*")} == {"accepted=true", "accepted=false"}
    for flag in (True, False):
        rows = spark.read.parquet(str(target / f"accepted={str(flag).lower()}")).collect()
        assert {r.request_seq for r in rows} == {v.request_seq for v in verdicts if v.accepted == flag}
        assert all((not r.violations) == flag for r in rows)
        assert {"body", "source", "received_at"} <= set(rows[0].asDict())
