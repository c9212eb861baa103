"""Compare a Spark result with a DuckDB statement over the same Parquet tables.

Rows are matched on the key columns (or as sorted multisets when there is no key); doubles are
compared with a relative tolerance, NaN equals NaN, and arrays element by element.
"""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ("transfers", "model_scores", "model_cards", "model_tests", "transfer_requests", "upload_batches")


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (bool, int)):
        return float(v)
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "asDict"):
        return [_norm(x) for x in v]
    return v


def values_equal(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(values_equal(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((v is None, str(_norm(v))) for v in row)


def compare(spark_df, sql: str, root: str, key: list[str] | None = None,
            rel: float = 1e-9, abs_tol: float = 1e-9) -> list[str]:
    """Differences between the Spark result and the SQL result; empty when they agree."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(sql, root)
    problems = []
    if list(d_cols) != list(s_cols):
        return [f"columns differ: spark {s_cols} vs sql {d_cols}"]
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}")
    if key:
        idx = [s_cols.index(k) for k in key]
        s_map = {tuple(_norm(r[i]) for i in idx): r for r in s_rows}
        d_map = {tuple(_norm(r[i]) for i in idx): r for r in d_rows}
        if len(s_map) != len(s_rows):
            problems.append("spark result repeats a key")
        for k, d in d_map.items():
            s = s_map.get(k)
            if s is None:
                problems.append(f"missing key {k}")
            else:
                for c, x, y in zip(s_cols, s, d):
                    if not values_equal(x, y, rel, abs_tol):
                        problems.append(f"key {k} column {c}: spark {x!r} vs sql {y!r}")
        extra = set(s_map) - set(d_map)
        if extra:
            problems.append(f"{len(extra)} extra keys, e.g. {sorted(map(str, extra))[:3]}")
    else:
        for s, d in zip(sorted(s_rows, key=_sort_key), sorted(d_rows, key=_sort_key)):
            for c, x, y in zip(s_cols, s, d):
                if not values_equal(x, y, rel, abs_tol):
                    problems.append(f"column {c}: spark {x!r} vs sql {y!r}")
    return problems[:20]
