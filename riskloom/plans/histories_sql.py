"""Reference SQL (DuckDB dialect) for the account histories."""

POINT_IN_TIME_FEATURES_SQL = """
WITH t AS (
  SELECT seq, received_at, nameOrig, nameDest, isFraud,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a
  FROM (SELECT DISTINCT * FROM transfers))
SELECT seq,
  CASE WHEN nameOrig IS NULL THEN 0 ELSE count(a) OVER sent END AS orig_txn_count,
  CASE WHEN nameOrig IS NULL THEN NULL ELSE avg(a) OVER sent END AS orig_avg_amount,
  CASE WHEN nameOrig IS NULL THEN NULL ELSE avg(isFraud) OVER sent END AS orig_fraud_ratio,
  CASE WHEN nameOrig IS NULL THEN NULL
       ELSE (epoch_us(received_at) - epoch_us(max(received_at) OVER sent)) / 3.6e9 END AS hours_since_last,
  CASE WHEN nameOrig IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY nameOrig ORDER BY received_at RANGE
    BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) END AS transactions_last_1h,
  CASE WHEN nameOrig IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY nameOrig ORDER BY received_at RANGE
    BETWEEN INTERVAL 5 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) END AS transactions_last_5h,
  CASE WHEN nameOrig IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY nameOrig ORDER BY received_at RANGE
    BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) END AS transactions_last_24h,
  CASE WHEN nameOrig IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY nameOrig ORDER BY received_at RANGE
    BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) END AS transactions_last_168h,
  CASE WHEN nameDest IS NULL THEN 0 ELSE count(a) OVER paid END AS dest_txn_count,
  CASE WHEN nameDest IS NULL THEN NULL ELSE avg(a) OVER paid END AS dest_avg_amount
FROM t
WINDOW sent AS (PARTITION BY nameOrig ORDER BY received_at
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       paid AS (PARTITION BY nameDest ORDER BY received_at
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""
