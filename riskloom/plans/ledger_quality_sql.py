"""Reference SQL (DuckDB dialect) for the ledger quality jobs, over the raw ``transfers`` table."""

LEDGER = "t AS (SELECT DISTINCT * FROM transfers)"
KNOWN = "('PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN')"
COLUMNS = ("seq", "transaction_id", "step", "type", "amount", "nameOrig", "oldbalanceOrg",
           "newbalanceOrig", "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud",
           "isFlaggedFraud", "received_at")
DOUBLES = ("amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in DOUBLES else f"{c} IS NULL"


def _valid(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)" if c in DOUBLES else c


INVALID_TYPES_SQL = f"""
SELECT DISTINCT type FROM transfers WHERE type IS NULL OR type NOT IN {KNOWN}
"""

NEGATIVE_AMOUNTS_SQL = f"""
WITH {LEDGER}
SELECT CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS negative_count FROM t
"""

NULL_COLUMNS_SQL = f"""
WITH {LEDGER}, c AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS \"column\", CAST(count(*) FILTER (WHERE {_missing(c)}) AS BIGINT) AS null_count FROM t"
    for c in COLUMNS) + """)
SELECT "column", null_count FROM c WHERE null_count > 0
"""

LABEL_PRESENCE_SQL = f"""
WITH {LEDGER}
SELECT avg(isFraud) AS fraud_rate, avg(isFraud) = 0 AS no_fraud FROM t
"""

_MISMATCH = ("coalesce(abs((CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END) "
             "- (CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END) "
             "- (CASE WHEN isnan(amount) THEN NULL ELSE amount END)) > 0.01, false)")

LEDGER_CONSISTENCY_SQL = f"""
WITH {LEDGER}, c AS (
  SELECT CAST(count(*) FILTER (WHERE {_MISMATCH}) AS BIGINT) AS mismatch_count,
         CAST(count(*) AS BIGINT) AS row_count FROM t)
SELECT mismatch_count, row_count, mismatch_count / row_count AS mismatch_rate,
       mismatch_count / row_count > 0.10 AS issue
FROM c
"""

DATASET_STATS_SQL = f"""
WITH {LEDGER}, v AS (SELECT *, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a FROM t)
SELECT CAST(count(*) AS BIGINT) AS total_transactions, CAST({len(COLUMNS)} AS INTEGER) AS total_columns,
       CAST(sum(isFraud) AS BIGINT) AS fraud_count, avg(isFraud) AS fraud_rate,
       sum(a) AS total_amount, avg(a) AS avg_amount, max(a) AS max_amount
FROM v
"""

TYPE_COUNTS_SQL = f"""
WITH {LEDGER}
SELECT type, CAST(count(*) AS BIGINT) AS count FROM t WHERE type IS NOT NULL
GROUP BY type ORDER BY count DESC, type
"""

_TYPES = {"seq": "bigint", "transaction_id": "string", "step": "int", "type": "string",
          "amount": "double", "nameOrig": "string", "oldbalanceOrg": "double",
          "newbalanceOrig": "double", "nameDest": "string", "oldbalanceDest": "double",
          "newbalanceDest": "double", "isFraud": "int", "isFlaggedFraud": "int",
          "received_at": "timestamp"}
_WIDTH = {"bigint": 8, "int": 4, "double": 8, "timestamp": 8}


def _bytes(c: str) -> str:
    if _TYPES[c] == "string":
        return f"coalesce(sum(octet_length(encode({c}))), 0)"
    return f"count(*) * {_WIDTH[_TYPES[c]]}"


COLUMN_PROFILE_SQL = f"""
WITH {LEDGER}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{_TYPES[c]}' AS data_type, "
    f"CAST(count(DISTINCT {_valid(c)}) AS BIGINT) AS distinct_count, "
    f"CAST({_bytes(c)} AS BIGINT) AS logical_bytes FROM t" for c in COLUMNS) + "\n"

VALIDATE_TRANSFERS_SQL = f"""
WITH {LEDGER},
bad AS (SELECT DISTINCT coalesce(type, 'null') AS v FROM t WHERE type IS NULL OR type NOT IN {KNOWN}),
nulls AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT {i} AS pos, '{c}' AS name, count(*) FILTER (WHERE {_missing(c)}) AS n FROM t"
    for i, c in enumerate(COLUMNS)) + f"""),
stats AS (SELECT count(*) FILTER (WHERE amount < 0) AS neg, avg(isFraud) AS rate,
                 count(*) FILTER (WHERE {_MISMATCH}) AS mismatch, count(*) AS n FROM t),
checks AS (
  SELECT 2 AS check_no, 'invalid_types' AS "check", count(*) AS count,
         list_sort(list(v)) AS detail FROM bad HAVING count(*) > 0
  UNION ALL
  SELECT 3, 'negative_amounts', neg, []::VARCHAR[] FROM stats WHERE neg > 0
  UNION ALL
  SELECT 4, 'null_values', count(*), list(name ORDER BY pos) FROM nulls WHERE n > 0 HAVING count(*) > 0
  UNION ALL
  SELECT 5, 'no_fraud', 0, []::VARCHAR[] FROM stats WHERE rate = 0
  UNION ALL
  SELECT 6, 'ledger_mismatch', mismatch, []::VARCHAR[] FROM stats WHERE mismatch / n > 0.10)
SELECT CAST(check_no AS INTEGER) AS check_no, "check", CAST(count AS BIGINT) AS count, detail
FROM checks
"""

_INT_COLUMNS = ("seq", "step", "isFraud", "isFlaggedFraud")
_DOUBLE_COLUMNS = DOUBLES
_STRING_COLUMNS = ("transaction_id", "type", "nameOrig", "nameDest")


def _narrow(c: str) -> str:
    if c in _INT_COLUMNS:
        lo, hi = f"min({c})", f"max({c})"
        return (f"CASE WHEN {lo} IS NULL THEN '{_TYPES[c]}' "
                f"WHEN {lo} > -128 AND {hi} < 127 THEN 'tinyint' "
                f"WHEN {lo} > -32768 AND {hi} < 32767 THEN 'smallint' "
                f"WHEN {lo} > -2147483648 AND {hi} < 2147483647 THEN 'int' ELSE 'bigint' END")
    if c in _DOUBLE_COLUMNS:
        v = _valid(c)
        return (f"CASE WHEN count({v}) = 0 THEN 'double' "
                f"WHEN count(*) FILTER (WHERE {v} IS NOT NULL AND NOT ({v} > -3.4028234663852886e38 "
                f"AND {v} < 3.4028234663852886e38)) = 0 THEN 'float' ELSE 'double' END")
    if c in _STRING_COLUMNS:
        return f"CASE WHEN count(DISTINCT {c}) / count(*) < 0.5 THEN 'category' ELSE 'string' END"
    return f"'{_TYPES[c]}'"


NARROW_TYPES_SQL = f"""
WITH {LEDGER}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{_TYPES[c]}' AS from_type, {_narrow(c)} AS to_type"
    + (" FROM t" if c in _INT_COLUMNS + _DOUBLE_COLUMNS + _STRING_COLUMNS else "")
    for c in COLUMNS) + "\n"
