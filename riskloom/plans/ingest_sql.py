"""Reference SQL (DuckDB dialect) for the capped ledger scan."""

SCAN_CAPPED_SQL = """
SELECT seq, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
       oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud
FROM (SELECT DISTINCT * FROM transfers) ORDER BY seq LIMIT 2100000
"""

SCAN_PREVIEW_SQL = """
SELECT seq, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
       oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud
FROM (SELECT DISTINCT * FROM transfers) ORDER BY seq LIMIT 10
"""

INGEST_TRANSFERS_SQL = """
SELECT DISTINCT seq, transaction_id, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig,
       nameDest, oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud, received_at
FROM transfers
"""

SINK_PARQUET_SQL = INGEST_TRANSFERS_SQL
