"""Reference SQL (DuckDB dialect) for the ledger feature jobs, over the raw ``transfers`` table.

Each statement restates one job independently of the Spark code, so tests can compare the two.
``DISTINCT *`` removes delivered copies (they are identical in every column); ``(CASE WHEN isnan(x, NaN) THEN NULL ELSE x, NaN END)``
turns NaN into null so comparisons with it are false; divisions by zero are written as null.
"""

LEDGER = "t AS (SELECT DISTINCT * FROM transfers)"

_CLEAN = """v AS (
  SELECT seq, type, step,
         (CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS a,
         (CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END) AS o,
         (CASE WHEN isnan(newbalanceOrig) THEN NULL ELSE newbalanceOrig END) AS n,
         (CASE WHEN isnan(oldbalanceDest) THEN NULL ELSE oldbalanceDest END) AS od,
         (CASE WHEN isnan(newbalanceDest) THEN NULL ELSE newbalanceDest END) AS dn,
         isFraud
  FROM t)"""

_RULES = """r AS (
  SELECT *,
    coalesce(a > 100000, false) AS r1,
    coalesce(o > 0 AND a / o > 0.8::DOUBLE, false) AS r2,
    coalesce(o > 0 AND (o - n) / o > 0.9::DOUBLE, false) AS r3,
    coalesce(type = 'TRANSFER' AND a > 50000, false) AS r4,
    coalesce(od >= 0 AND dn > od AND dn - od > a * 0.9::DOUBLE AND a > 10000, false) AS r5,
    coalesce(type = 'CASH_OUT' AND a > 50000, false) AS r6,
    coalesce(o > 0 AND abs(a - o) < 10, false) AS r7,
    coalesce(type = 'TRANSFER' AND a > 100000, false) AS r8
  FROM v),
s AS (
  SELECT *, CAST(30 * r1::INT + 25 * r2::INT + 20 * r3::INT + 15 * r4::INT + 10 * r5::INT
                 + 15 * r6::INT + 20 * r7::INT + 10 * r8::INT AS INTEGER) AS score
  FROM r)"""

RULE_SCORE_SQL = f"""
WITH {LEDGER}, {_CLEAN}, {_RULES}
SELECT seq, score,
       list_filter([CASE WHEN r1 THEN 1 END, CASE WHEN r2 THEN 2 END, CASE WHEN r3 THEN 3 END,
                    CASE WHEN r4 THEN 4 END, CASE WHEN r5 THEN 5 END, CASE WHEN r6 THEN 6 END,
                    CASE WHEN r7 THEN 7 END, CASE WHEN r8 THEN 8 END], lambda x: x IS NOT NULL) AS fired
FROM s
"""

RULE_REASONS_SQL = f"""
WITH {LEDGER}, {_CLEAN}, {_RULES}
SELECT seq, list_filter([
    CASE WHEN r1 THEN 'Very high amount ($' || format('{{:,.2f}}', a) || ')' END,
    CASE WHEN r2 THEN 'Amount is ' || format('{{:.1f}}', a / o * 100.0) || '% of balance' END,
    CASE WHEN r3 THEN 'Balance ' || format('{{:.1f}}', (o - n) / o * 100.0) || '% emptied' END,
    CASE WHEN r4 THEN 'Large transfer ($' || format('{{:,.2f}}', a) || ')' END,
    CASE WHEN r5 THEN 'Destination balance increased by $' || format('{{:,.2f}}', dn - od) END,
    CASE WHEN r6 THEN 'Large cash out ($' || format('{{:,.2f}}', a) || ')' END,
    CASE WHEN r7 THEN 'Amount equals full balance' END,
    CASE WHEN r8 THEN 'High amount transfer' END], lambda x: x IS NOT NULL) AS reasons
FROM s
"""

_TIERS = """
       least(score::DOUBLE / 100, 0.99::DOUBLE) AS fraud_probability,
       CASE WHEN score >= 60 THEN 'HIGH' WHEN score >= 30 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       CASE WHEN score >= 60 THEN 'BLOCK' WHEN score >= 30 THEN 'REVIEW' ELSE 'APPROVE' END AS decision"""

RULE_DECISION_SQL = f"""
WITH {LEDGER}, {_CLEAN}, {_RULES}
SELECT seq, score, {_TIERS}, 'rule_based' AS method
FROM s
"""

RULE_OUTCOME_SUMMARY_SQL = f"""
WITH {LEDGER}, {_CLEAN}, {_RULES}, d AS (SELECT a, isFraud, {_TIERS} FROM s)
SELECT risk_level, decision, count(*) AS transactions, sum(a) AS total_amount,
       CAST(sum(isFraud) AS BIGINT) AS fraud_count
FROM d GROUP BY risk_level, decision
"""

TYPE_ONE_HOT_SQL = f"""
WITH {LEDGER}
SELECT seq,
       coalesce(type = 'CASH_IN', false)::INT AS type_CASH_IN,
       coalesce(type = 'CASH_OUT', false)::INT AS type_CASH_OUT,
       coalesce(type = 'DEBIT', false)::INT AS type_DEBIT,
       coalesce(type = 'PAYMENT', false)::INT AS type_PAYMENT,
       coalesce(type = 'TRANSFER', false)::INT AS type_TRANSFER
FROM t
"""

_TYPE_RISK = """CASE type WHEN 'TRANSFER' THEN 0.8::DOUBLE WHEN 'CASH_OUT' THEN 0.7::DOUBLE
       WHEN 'DEBIT' THEN 0.3::DOUBLE WHEN 'PAYMENT' THEN 0.2::DOUBLE WHEN 'CASH_IN' THEN 0.1::DOUBLE
       ELSE 0.5::DOUBLE END"""

TYPE_RISK_SQL = f"""
WITH {LEDGER}
SELECT seq, {_TYPE_RISK} AS type_risk_score FROM t
"""

TYPE_FLAGS_SQL = f"""
WITH {LEDGER}
SELECT seq, coalesce(type IN ('TRANSFER', 'CASH_OUT'), false)::INT AS is_transfer_or_cashout,
       coalesce(type = 'CASH_IN', false)::INT AS is_cash_in
FROM t
"""

BALANCE_CHANGES_SQL = f"""
WITH {LEDGER}
SELECT seq,
       oldbalanceOrg - newbalanceOrig AS balance_change_orig,
       newbalanceDest - oldbalanceDest AS balance_change_dest,
       CASE WHEN oldbalanceOrg + 1 <> 0
            THEN (oldbalanceOrg - newbalanceOrig) / (oldbalanceOrg + 1) END AS balance_change_ratio_orig,
       CASE WHEN oldbalanceDest + 1 <> 0
            THEN (newbalanceDest - oldbalanceDest) / (oldbalanceDest + 1) END AS balance_change_ratio_dest,
       oldbalanceOrg - oldbalanceDest AS balance_diff
FROM t
"""

BALANCE_ERRORS_SQL = f"""
WITH {LEDGER}
SELECT seq,
       (oldbalanceOrg - newbalanceOrig) - amount AS balance_error_orig,
       (newbalanceDest - oldbalanceDest) - amount AS balance_error_dest,
       coalesce(abs((CASE WHEN isnan((oldbalanceOrg - newbalanceOrig) - amount) THEN NULL ELSE (oldbalanceOrg - newbalanceOrig) - amount END)) > 0.01, false)::INT
         AS has_balance_error
FROM t
"""

BALANCE_COVERAGE_SQL = f"""
WITH {LEDGER}
SELECT seq,
       CASE WHEN oldbalanceOrg + 1 <> 0 THEN amount / (oldbalanceOrg + 1) END AS amount_vs_balance_orig,
       CASE WHEN oldbalanceDest + 1 <> 0 THEN amount / (oldbalanceDest + 1) END AS amount_vs_balance_dest,
       coalesce(oldbalanceOrg + 1 <> 0 AND (CASE WHEN isnan(abs(oldbalanceOrg - newbalanceOrig)
                / (oldbalanceOrg + 1)) THEN NULL ELSE abs(oldbalanceOrg - newbalanceOrig)
                / (oldbalanceOrg + 1) END) > 0.9::DOUBLE, false)::INT AS is_full_balance_orig,
       coalesce((CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END) >= (CASE WHEN isnan(amount) THEN NULL ELSE amount END), false)::INT
         AS has_enough_balance
FROM t
"""

_HOUR = "CAST(((step % 24) + 24) % 24 AS INTEGER)"
_DAY = "CAST(((floor(step / 24.0) % 7) + 7) % 7 AS INTEGER)"

CALENDAR_PARTS_SQL = f"""
WITH {LEDGER}
SELECT seq, {_HOUR} AS hour, {_DAY} AS day, ({_DAY} >= 5)::INT AS is_weekend FROM t
"""

DAY_PARTS_SQL = f"""
WITH {LEDGER}, h AS (SELECT seq, {_HOUR} AS hour FROM t)
SELECT seq, (hour >= 22 OR hour <= 5)::INT AS is_night, (hour BETWEEN 6 AND 11)::INT AS is_morning,
       (hour BETWEEN 12 AND 17)::INT AS is_afternoon, (hour BETWEEN 18 AND 21)::INT AS is_evening
FROM h
"""

AMOUNT_LOG_SQL = f"""
WITH {LEDGER}
SELECT seq, CASE WHEN amount IS NULL OR amount <= -1 THEN NULL ELSE ln(1 + amount) END AS amount_log
FROM t
"""

AMOUNT_BINS_SQL = f"""
WITH {LEDGER}, v AS (SELECT seq, (CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS a FROM t)
SELECT seq, CASE WHEN a IS NULL OR a <= 0 THEN 'nan' WHEN a <= 100 THEN 'micro'
                 WHEN a <= 1000 THEN 'small' WHEN a <= 10000 THEN 'medium'
                 WHEN a <= 100000 THEN 'large' ELSE 'huge' END AS amount_category
FROM v
"""

AMOUNT_ROUNDNESS_SQL = f"""
WITH {LEDGER}, v AS (SELECT seq, (CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS a FROM t)
SELECT seq, coalesce(fmod(a, 10.0) = 0, false)::INT AS is_rounded_amount,
       coalesce(fmod(a, 1000.0) = 0, false)::INT AS is_very_round,
       coalesce((fmod(a, 1.0) <> 0)::INT, 1) AS has_decimals
FROM v
"""

ASSIGN_IDS_SQL = f"""
WITH {LEDGER}
SELECT seq, coalesce(transaction_id, 'TXN_' || strftime(received_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S')
                     || '_' || CAST(seq AS VARCHAR)) AS transaction_id
FROM t
"""

_ORIG = """o AS (
  SELECT nameOrig, count(a) AS orig_txn_count, avg(a) AS orig_avg_amount,
         coalesce(stddev_samp(a), 0.0) AS orig_std_amount, max(a) AS orig_max_amount,
         min(a) AS orig_min_amount, coalesce(sum(a), 0.0) AS orig_sum_amount,
         max(a) - min(a) AS orig_amount_range,
         CAST(sum(isFraud) AS BIGINT) AS orig_fraud_count, avg(isFraud) AS orig_fraud_ratio
  FROM (SELECT nameOrig, (CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS a, isFraud FROM t)
  WHERE nameOrig IS NOT NULL GROUP BY nameOrig)"""

_DEST = """d AS (
  SELECT nameDest, count(a) AS dest_txn_count, avg(a) AS dest_avg_amount,
         coalesce(stddev_samp(a), 0.0) AS dest_std_amount, max(a) AS dest_max_amount,
         coalesce(sum(a), 0.0) AS dest_sum_amount
  FROM (SELECT nameDest, (CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS a FROM t)
  WHERE nameDest IS NOT NULL GROUP BY nameDest)"""

ORIGIN_PROFILE_SQL = f"""
WITH {LEDGER}, {_ORIG}
SELECT t.seq, o.orig_txn_count, o.orig_avg_amount, o.orig_std_amount, o.orig_max_amount,
       o.orig_min_amount, o.orig_sum_amount, o.orig_amount_range
FROM t LEFT JOIN o ON t.nameOrig = o.nameOrig
"""

ORIGIN_FRAUD_HISTORY_SQL = f"""
WITH {LEDGER}, {_ORIG}
SELECT t.seq, o.orig_fraud_count, o.orig_fraud_ratio
FROM t LEFT JOIN o ON t.nameOrig = o.nameOrig
"""

DEST_PROFILE_SQL = f"""
WITH {LEDGER}, {_DEST}
SELECT t.seq, d.dest_txn_count, d.dest_avg_amount, d.dest_std_amount, d.dest_max_amount,
       d.dest_sum_amount
FROM t LEFT JOIN d ON t.nameDest = d.nameDest
"""

ACCOUNT_RELATIVE_SQL = f"""
WITH {LEDGER}, {_ORIG}, {_DEST}
SELECT t.seq,
       CASE WHEN o.orig_avg_amount + 1 <> 0 THEN t.amount / (o.orig_avg_amount + 1) END AS amount_vs_orig_avg,
       CASE WHEN d.dest_avg_amount + 1 <> 0 THEN t.amount / (d.dest_avg_amount + 1) END AS amount_vs_dest_avg,
       coalesce(o.orig_txn_count = 1, false)::INT AS is_new_origin,
       coalesce(d.dest_txn_count = 1, false)::INT AS is_new_dest
FROM t LEFT JOIN o ON t.nameOrig = o.nameOrig LEFT JOIN d ON t.nameDest = d.nameDest
"""

INTERACTIONS_SQL = f"""
WITH {LEDGER}, {_ORIG}
SELECT t.seq,
       t.amount * {_TYPE_RISK.replace('type', 't.type')} AS amount_type_risk,
       (t.oldbalanceOrg - t.newbalanceOrig) * t.amount AS balance_change_amount_interaction,
       t.amount * o.orig_fraud_ratio AS amount_orig_fraud_ratio,
       {_TYPE_RISK.replace('type', 't.type')} * abs(t.oldbalanceOrg - t.newbalanceOrig)
         AS type_risk_balance_change
FROM t LEFT JOIN o ON t.nameOrig = o.nameOrig
"""

TIME_FREQUENCY_SQL = f"""
WITH {LEDGER}, s AS (SELECT seq, {_HOUR} AS hour, {_DAY} AS day FROM t)
SELECT seq,
       count(*) OVER (PARTITION BY hour) / count(*) OVER () AS hour_frequency,
       count(*) OVER (PARTITION BY day) / count(*) OVER () AS day_frequency
FROM s
"""

AMOUNT_ZSCORE_SQL = f"""
WITH {LEDGER}, m AS (SELECT avg(a) AS mu, stddev_samp(a) AS sd
                     FROM (SELECT (CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS a FROM t))
SELECT seq, (amount - mu) / (sd + 1e-6) AS amount_z_score FROM t, m
"""

HIGH_AMOUNT_SQL = f"""
WITH {LEDGER}, v AS (SELECT seq, (CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS a FROM t),
q AS (SELECT quantile_cont(a, 0.95) AS q95 FROM v)
SELECT seq, coalesce(a > q95, false)::INT AS is_high_amount FROM v, q
"""

AMOUNT_PERCENTILE_SQL = f"""
WITH {LEDGER}, v AS (SELECT seq, (CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS a FROM t),
c AS (SELECT a, count(*) AS k FROM v WHERE a IS NOT NULL GROUP BY a),
r AS (SELECT a, (sum(k) OVER (ORDER BY a ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - k
                 + (k + 1) / 2.0) / sum(k) OVER () AS amount_percentile FROM c)
SELECT v.seq, r.amount_percentile FROM v LEFT JOIN r ON v.a = r.a
"""

_TIMELINE = """tl AS (
  SELECT seq, nameOrig, step,
         CASE WHEN nameOrig IS NOT NULL THEN
           CAST(row_number() OVER (PARTITION BY nameOrig ORDER BY step, seq) AS INTEGER) END AS txn_no,
         CASE WHEN nameOrig IS NULL THEN 0.0
              ELSE coalesce(step - lag(step) OVER (PARTITION BY nameOrig ORDER BY step, seq), 0)::DOUBLE
         END AS time_since_last_txn
  FROM t)"""

ACCOUNT_TIMELINE_SQL = f"""
WITH {LEDGER}, {_TIMELINE}
SELECT seq, nameOrig, step, txn_no FROM tl ORDER BY nameOrig NULLS FIRST, step, seq
"""

TIME_SINCE_LAST_SQL = f"""
WITH {LEDGER}, {_TIMELINE}
SELECT seq, time_since_last_txn FROM tl
"""

VELOCITY_COUNTS_SQL = f"""
WITH {LEDGER}, {_TIMELINE}
SELECT seq,
       CAST(CASE WHEN txn_no IS NULL THEN 0 ELSE least(txn_no - 1, 0, 50) END AS INTEGER) AS transactions_last_1h,
       CAST(CASE WHEN txn_no IS NULL THEN 0 ELSE least(txn_no - 1, 4, 50) END AS INTEGER) AS transactions_last_5h,
       CAST(CASE WHEN txn_no IS NULL THEN 0 ELSE least(txn_no - 1, 23, 50) END AS INTEGER) AS transactions_last_24h,
       CAST(CASE WHEN txn_no IS NULL THEN 0 ELSE least(txn_no - 1, 167, 50) END AS INTEGER) AS transactions_last_168h
FROM tl
"""
