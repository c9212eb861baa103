"""Reference SQL (DuckDB dialect) for the decision jobs and the reports built on them."""

from riskloom.plans.ledger_features_sql import _CLEAN, _RULES, LEDGER

_RULE_REASONS = """list_filter([
    CASE WHEN r1 THEN 'Very high amount ($' || format('{:,.2f}', a) || ')' END,
    CASE WHEN r2 THEN 'Amount is ' || format('{:.1f}', a / o * 100.0) || '% of balance' END,
    CASE WHEN r3 THEN 'Balance ' || format('{:.1f}', (o - n) / o * 100.0) || '% emptied' END,
    CASE WHEN r4 THEN 'Large transfer ($' || format('{:,.2f}', a) || ')' END,
    CASE WHEN r5 THEN 'Destination balance increased by $' || format('{:,.2f}', dn - od) END,
    CASE WHEN r6 THEN 'Large cash out ($' || format('{:,.2f}', a) || ')' END,
    CASE WHEN r7 THEN 'Amount equals full balance' END,
    CASE WHEN r8 THEN 'High amount transfer' END], lambda x: x IS NOT NULL)"""


def _model_tier(p: str, t: str) -> str:
    return (f"CASE WHEN {p} IS NULL THEN NULL WHEN {p} < 0.3::DOUBLE THEN 'LOW' "
            f"WHEN {p} < {t} THEN 'MEDIUM' ELSE 'HIGH' END")


def _decision(level: str) -> str:
    return (f"CASE {level} WHEN 'HIGH' THEN 'BLOCK' WHEN 'MEDIUM' THEN 'REVIEW' "
            f"WHEN 'LOW' THEN 'APPROVE' END")


def _version_scores(version: str) -> str:
    return (f"ms AS (SELECT DISTINCT seq, probability FROM model_scores "
            f"WHERE model_version = '{version}')")


def _threshold(version: str) -> str:
    return (f"th AS (SELECT coalesce(max(optimal_threshold), 0.5) AS t FROM model_cards "
            f"WHERE model_version = '{version}')")


MODEL_DECISION_SQL = f"""
WITH {_version_scores('v1.2.0')}, {_threshold('v1.2.0')},
m AS (SELECT seq, probability AS p, {_model_tier('probability', 't')} AS lvl FROM ms, th)
SELECT seq, CASE WHEN lvl IS NOT NULL THEN round(p, 4) END AS fraud_probability,
       lvl AS risk_level, {_decision('lvl')} AS decision, 'ml' AS method
FROM m
"""

POLICY_DECISION_SQL = f"""
WITH {_version_scores('v1.1.0')},
m AS (SELECT seq, probability AS p,
             CASE WHEN probability < 0.3::DOUBLE THEN 'LOW' WHEN probability < 0.75::DOUBLE
                  THEN 'MEDIUM' ELSE 'HIGH' END AS lvl
      FROM ms WHERE probability IS NOT NULL)
SELECT seq, round(p, 4) AS fraud_probability, lvl AS risk_level, {_decision('lvl')} AS decision,
       CASE lvl WHEN 'LOW' THEN 'green' WHEN 'MEDIUM' THEN 'orange' ELSE 'red' END AS color
FROM m
"""

_HYBRID_SELECT = f"""
  SELECT s.*, x.p, x.t,
         {_model_tier('x.p', 'x.t')} AS m_lvl,
         CASE WHEN score >= 60 THEN 'HIGH' WHEN score >= 30 THEN 'MEDIUM' ELSE 'LOW' END AS r_lvl,
         {_RULE_REASONS} AS rule_reasons
  FROM s LEFT JOIN x ON s.seq = x.seq"""

_HYBRID_OUT = f"""
  SELECT *, m_lvl IS NULL OR (m_lvl = 'LOW' AND r_lvl IN ('MEDIUM', 'HIGH')) AS use_rules FROM hb"""

_HYBRID_COLUMNS = f"""
       CASE WHEN use_rules THEN least(score::DOUBLE / 100, 0.99::DOUBLE) ELSE round(p, 4) END AS fraud_probability,
       CASE WHEN use_rules THEN r_lvl ELSE m_lvl END AS risk_level,
       {_decision('CASE WHEN use_rules THEN r_lvl ELSE m_lvl END')} AS decision,
       CASE WHEN use_rules THEN 'rule_based' ELSE 'ml' END AS method,
       CASE WHEN use_rules THEN score END AS score,
       CASE WHEN use_rules THEN rule_reasons END AS reasons"""

HYBRID_DECISION_SQL = f"""
WITH {LEDGER}, {_CLEAN}, {_RULES},
first AS (SELECT DISTINCT seq, probability, model_version, scored_at,
                 row_number() OVER (PARTITION BY seq ORDER BY scored_at, model_version) AS rn
          FROM (SELECT DISTINCT * FROM model_scores)),
x AS (SELECT f.seq, f.probability AS p, coalesce(c.optimal_threshold, 0.5) AS t
      FROM first f LEFT JOIN model_cards c ON f.model_version = c.model_version WHERE f.rn = 1),
hb AS ({_HYBRID_SELECT}),
h AS ({_HYBRID_OUT})
SELECT seq, {_HYBRID_COLUMNS}
FROM h
"""

SCORED_CTE = f"""{LEDGER}, {_CLEAN}, {_RULES}, {_version_scores('v1.2.0')}, {_threshold('v1.2.0')},
x AS (SELECT ms.seq, ms.probability AS p, th.t FROM ms, th),
hb AS ({_HYBRID_SELECT}),
h AS ({_HYBRID_OUT}),
ids AS (SELECT seq, transaction_id, row_number() OVER (ORDER BY seq) - 1 AS pos FROM t),
scored AS (
  SELECT h.seq, coalesce(ids.transaction_id, 'BATCH_' || CAST(ids.pos AS VARCHAR)) AS transaction_id,
         {_HYBRID_COLUMNS}
  FROM h JOIN ids ON h.seq = ids.seq)"""

SCORE_TRANSFERS_BATCH_SQL = f"""
WITH {SCORED_CTE}
SELECT seq, transaction_id, fraud_probability, risk_level, decision, method, score, reasons
FROM scored
"""

RISK_DISTRIBUTION_SQL = f"""
WITH {SCORED_CTE}
SELECT risk_level, CAST(count(*) AS BIGINT) AS count,
       CAST((SELECT count(*) FROM scored) AS BIGINT) AS total,
       count(*) * 100.0 / (SELECT count(*) FROM scored) AS pct
FROM scored GROUP BY risk_level
"""

DECISION_DISTRIBUTION_SQL = f"""
WITH {SCORED_CTE}
SELECT decision, CAST(count(*) AS BIGINT) AS count, count(*) / (SELECT count(*) FROM scored) AS share
FROM scored GROUP BY decision
"""

METHOD_COUNTS_SQL = f"""
WITH {SCORED_CTE}
SELECT CAST(count(*) FILTER (WHERE method = 'ml') AS BIGINT) AS ml_count,
       CAST(count(*) FILTER (WHERE method = 'rule_based') AS BIGINT) AS rule_based_count
FROM scored
"""

PROBABILITY_BAND_SQL = f"""
WITH {SCORED_CTE}
SELECT seq, CASE WHEN fraud_probability > 0.7::DOUBLE THEN 'high'
                 WHEN fraud_probability > 0.3::DOUBLE THEN 'medium' ELSE 'low' END AS band
FROM scored
"""

PROBABILITY_STATS_SQL = f"""
WITH {SCORED_CTE}
SELECT avg(fraud_probability) AS avg_probability, max(fraud_probability) AS max_probability,
       min(fraud_probability) AS min_probability
FROM scored
"""

PROBABILITY_HISTOGRAM_SQL = f"""
WITH {SCORED_CTE},
b AS (SELECT CAST(least(floor(fraud_probability * 30), 29) AS INTEGER) AS bin, count(*) AS n
      FROM scored WHERE fraud_probability IS NOT NULL GROUP BY 1),
axis AS (SELECT CAST(range AS INTEGER) AS bin FROM range(30))
SELECT axis.bin, axis.bin / 30.0 AS lower, (axis.bin + 1) / 30.0 AS upper,
       CAST(coalesce(b.n, 0) AS BIGINT) AS count
FROM axis LEFT JOIN b ON axis.bin = b.bin
"""

RESULTS_TABLE_SQL = f"""
WITH {SCORED_CTE}
SELECT seq, transaction_id, fraud_probability * 100 AS probability_pct, risk_level, decision,
       method, score
FROM scored
"""
