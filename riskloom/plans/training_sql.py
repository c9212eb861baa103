"""Reference SQL (DuckDB dialect) for the class weights of the exact stratified split: the split
sizes per label are fixed, so the training rows and fraud rate follow from the label counts."""

CLASS_WEIGHTS_SQL = """
WITH t AS (SELECT DISTINCT seq, isFraud FROM transfers),
c AS (SELECT isFraud, count(*) AS n FROM t GROUP BY isFraud),
s AS (SELECT isFraud, n, ceil(0.15::DOUBLE * n) AS test_n FROM c),
tr AS (SELECT isFraud, n - test_n - ceil(0.25::DOUBLE * (n - test_n)) AS train_n FROM s),
r AS (SELECT sum(train_n) AS rows, sum(CASE WHEN isFraud = 1 THEN train_n ELSE 0 END)::DOUBLE
             / sum(train_n) AS rate FROM tr)
SELECT CAST(rows AS BIGINT) AS train_rows, rate AS fraud_rate,
       least((1 - rate) / (rate + 1e-6), 100.0) AS pos_weight
FROM r
"""

_NUMERIC = ("step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")


def _valid(c: str) -> str:
    return f"(CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END)"


_BAND = """CASE WHEN a IS NULL OR a <= 0 THEN 'nan' WHEN a <= 100 THEN 'micro' WHEN a <= 1000 THEN 'small'
              WHEN a <= 10000 THEN 'medium' WHEN a <= 100000 THEN 'large' ELSE 'huge' END"""

LABEL_ENCODE_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM transfers),
v AS (SELECT seq, coalesce(type, 'nan') AS tv, {_valid('amount')} AS a FROM t),
b AS (SELECT seq, tv, {_BAND} AS band FROM v)
SELECT seq, CAST(dense_rank() OVER (ORDER BY tv) - 1 AS INTEGER) AS type_encoded,
       CAST(dense_rank() OVER (ORDER BY band) - 1 AS INTEGER) AS amount_category_encoded
FROM b
"""

_STATS = ", ".join(f"avg({_valid(c)}) AS m_{c}, CASE WHEN stddev_pop({_valid(c)}) = 0 THEN 1.0 "
                   f"ELSE stddev_pop({_valid(c)}) END AS s_{c}" for c in _NUMERIC)

STANDARD_SCALE_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM transfers), st AS (SELECT {_STATS} FROM t)
SELECT seq, """ + ", ".join(f"({c}::DOUBLE - m_{c}) / s_{c} AS {c}" for c in _NUMERIC) + """
FROM t, st
"""

_FEATURES = ("step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
             "newbalanceDest", "type_CASH_IN", "type_CASH_OUT", "type_DEBIT", "type_PAYMENT",
             "type_TRANSFER", "type_risk_score", "balance_change_orig", "balance_error_orig",
             "amount_vs_balance_orig", "orig_txn_count", "orig_avg_amount", "orig_fraud_ratio",
             "dest_txn_count", "dest_avg_amount", "amount_log", "amount_z_score", "hour",
             "is_night", "amount_type_risk")

FEATURE_STATE_ROUNDTRIP_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM transfers),
v AS (SELECT coalesce(type, 'nan') AS tv, {_valid('amount')} AS a FROM t),
tv AS (SELECT DISTINCT tv FROM v),
bv AS (SELECT DISTINCT {_BAND} AS band FROM v),
st AS (SELECT {_STATS} FROM t)
SELECT 'type_vocab' AS kind, CAST(row_number() OVER (ORDER BY tv) - 1 AS INTEGER) AS position,
       tv AS item, NULL::DOUBLE AS mean, NULL::DOUBLE AS std FROM tv
UNION ALL
SELECT 'amount_category_vocab', CAST(row_number() OVER (ORDER BY band) - 1 AS INTEGER), band,
       NULL, NULL FROM bv
UNION ALL
""" + "\nUNION ALL\n".join(
    f"SELECT 'scaler', {i}, '{c}', m_{c}, s_{c} FROM st" for i, c in enumerate(_NUMERIC)) + """
UNION ALL
""" + "\nUNION ALL\n".join(
    f"SELECT 'feature', {i}, '{f}', NULL, NULL" for i, f in enumerate(_FEATURES)) + "\n"
