"""Reference SQL (DuckDB dialect) for the monitoring reports."""

from riskloom.plans.ledger_features_sql import RULE_SCORE_SQL

_PAIRS = """
t AS (SELECT DISTINCT seq, isFraud AS label, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
      FROM transfers),
p AS (SELECT DISTINCT s.seq, model_version, probability AS score, label, amount
      FROM model_scores s JOIN t USING (seq) WHERE probability IS NOT NULL)"""

_HIGH_SCORE = 60

RULE_VALUE_REPORT_SQL = f"""
WITH s AS ({RULE_SCORE_SQL}),
t AS (SELECT DISTINCT seq, isFraud, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount FROM transfers),
r AS (SELECT * FROM (VALUES (1, 30), (2, 25), (3, 20), (4, 15), (5, 10), (6, 15), (7, 20), (8, 10)) v(rule, points)),
f AS (SELECT rule, isFraud = 1 AS fraud, amount, list_contains(s.fired, rule) AS fired,
             list_contains(s.fired, rule) AND score >= {_HIGH_SCORE} AND score - points < {_HIGH_SCORE} AS released
      FROM s JOIN t USING (seq) CROSS JOIN r)
SELECT rule::INT AS rule, count_if(fired)::BIGINT AS fired, count_if(fired AND fraud)::BIGINT AS fired_frauds,
  count_if(released AND fraud)::BIGINT AS released_frauds, count_if(released AND NOT fraud)::BIGINT AS released_good,
  coalesce(sum(amount) FILTER (released AND fraud), 0) AS released_fraud_amount
FROM f GROUP BY rule
"""

MODEL_HEALTH_REPORT_SQL = f"""
WITH {_PAIRS},
c AS (SELECT model_version, coalesce(optimal_threshold, 0.5) AS threshold FROM model_cards),
last AS (SELECT * FROM model_tests
         QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY tested_at DESC, test_id DESC) = 1),
q AS (SELECT p.*, threshold, score >= threshold AS pos, label = 1 AS fraud,
        rank() OVER up + (count(*) OVER (PARTITION BY model_version, score) - 1) / 2.0 AS mid,
        count_if(label = 1) OVER down / (count(*) OVER down)::DOUBLE AS precision_at
      FROM p JOIN c USING (model_version)
      WINDOW up AS (PARTITION BY model_version ORDER BY score),
             down AS (PARTITION BY model_version ORDER BY score DESC)),
a AS (SELECT model_version, count(*) AS scored, count_if(pos AND fraud)::DOUBLE AS tp,
        count_if(pos)::DOUBLE AS flagged, count_if(fraud)::DOUBLE AS frauds, count_if(NOT fraud)::DOUBLE AS good,
        sum(mid) FILTER (fraud) AS mids, sum(precision_at) FILTER (fraud) AS steps,
        coalesce(sum(amount) FILTER (fraud AND pos), 0) AS caught,
        coalesce(sum(amount) FILTER (fraud AND NOT pos), 0) AS missed
      FROM q GROUP BY model_version)
SELECT c.model_version, c.threshold, dataset_size, precision AS test_precision, recall AS test_recall,
  f1_score AS test_f1, roc_auc AS test_roc_auc, pr_auc AS test_pr_auc, coalesce(scored, 0)::BIGINT AS scored,
  CASE WHEN scored > 0 THEN CASE WHEN flagged > 0 THEN tp / flagged ELSE 0 END END AS live_precision,
  CASE WHEN scored > 0 THEN CASE WHEN frauds > 0 THEN tp / frauds ELSE 0 END END AS live_recall,
  CASE WHEN scored > 0 THEN CASE WHEN flagged + frauds > 0 THEN 2 * tp / (flagged + frauds) ELSE 0 END END AS live_f1,
  CASE WHEN frauds > 0 AND good > 0 THEN (mids - frauds * (frauds + 1) / 2) / (frauds * good) END AS live_roc_auc,
  CASE WHEN frauds > 0 AND good > 0 THEN steps / frauds END AS live_pr_auc,
  coalesce(caught, 0) AS caught_amount, coalesce(missed, 0) AS missed_amount
FROM c LEFT JOIN last USING (model_version) LEFT JOIN a USING (model_version)
"""

COMPARE_MODEL_VERSIONS_SQL = f"""
WITH {_PAIRS},
j AS (SELECT p.*, label = 1 AS fraud, score >= 0.3 AND score >= coalesce(optimal_threshold, 0.5) AS blocks
      FROM p LEFT JOIN model_cards USING (model_version) WHERE NOT isnan(score)),
b AS (SELECT x.model_version AS version_a, y.model_version AS version_b, x.fraud, x.amount,
        x.blocks AS a, y.blocks AS b, x.score AS score_a, y.score AS score_b
      FROM j x JOIN j y ON x.seq = y.seq AND x.model_version < y.model_version),
r AS (SELECT *,
        rank() OVER (PARTITION BY version_a, version_b ORDER BY score_a)
          + (count(*) OVER (PARTITION BY version_a, version_b, score_a) - 1) / 2.0 AS mid_a,
        rank() OVER (PARTITION BY version_a, version_b ORDER BY score_b)
          + (count(*) OVER (PARTITION BY version_a, version_b, score_b) - 1) / 2.0 AS mid_b
      FROM b),
g AS (SELECT version_a, version_b, count(*)::BIGINT AS shared, count_if(fraud)::BIGINT AS frauds,
        count_if(NOT fraud AND a)::BIGINT AS good_blocked_a, count_if(NOT fraud AND b)::BIGINT AS good_blocked_b,
        count_if(fraud AND a AND NOT b)::BIGINT AS frauds_only_a,
        count_if(fraud AND b AND NOT a)::BIGINT AS frauds_only_b,
        coalesce(sum(amount) FILTER (fraud AND a AND NOT b), 0) AS amount_only_a,
        coalesce(sum(amount) FILTER (fraud AND b AND NOT a), 0) AS amount_only_b,
        sum(mid_a) FILTER (fraud) AS mids_a, sum(mid_b) FILTER (fraud) AS mids_b
      FROM r GROUP BY ALL)
SELECT * EXCLUDE (mids_a, mids_b),
  CASE WHEN frauds > 0 AND frauds < shared THEN
    (mids_a - frauds * (frauds + 1) / 2.0) / (frauds * (shared - frauds)) END AS roc_auc_a,
  CASE WHEN frauds > 0 AND frauds < shared THEN
    (mids_b - frauds * (frauds + 1) / 2.0) / (frauds * (shared - frauds)) END AS roc_auc_b
FROM g
"""

DRIFT_REPORT_SQL = """
WITH s AS (SELECT seq, probability FROM model_scores
           QUALIFY row_number() OVER (PARTITION BY seq ORDER BY scored_at, model_version) = 1),
t AS (SELECT DISTINCT transfers.*, probability, floor((step - 1) / 168)::INT + 1 AS week
      FROM transfers LEFT JOIN s USING (seq)),
n AS (SELECT week, feature, v FROM t UNPIVOT INCLUDE NULLS (v FOR feature IN (
        amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, probability))),
v AS (SELECT week, feature, CASE WHEN isnan(v) THEN NULL ELSE v END AS num, NULL::VARCHAR AS txt FROM n
      UNION ALL SELECT week, 'type', NULL, type FROM t
      UNION ALL SELECT week, 'isFraud', NULL, isFraud::VARCHAR FROM t),
w AS (SELECT week, feature, count(*) AS rows, count(coalesce(num::VARCHAR, txt)) AS held FROM v GROUP BY ALL),
k AS (SELECT l.week, l.feature, num, txt, sum(CASE WHEN v.week = 1 THEN 0 ELSE 1 END) / l.held AS new,
             sum(CASE WHEN v.week = 1 THEN 1 ELSE 0 END) / b.held AS old
      FROM w l JOIN w b ON b.feature = l.feature AND b.week = 1
      JOIN v ON v.feature = l.feature AND v.week IN (1, l.week) AND coalesce(num::VARCHAR, txt) IS NOT NULL
      WHERE l.week > 1 AND l.held > 0 AND b.held > 0 GROUP BY l.week, l.feature, num, txt, l.held, b.held),
d AS (SELECT week, feature, CASE WHEN txt IS NULL THEN abs(sum(new - old) OVER (
               PARTITION BY week, feature ORDER BY num ROWS UNBOUNDED PRECEDING)) END AS apart,
             CASE WHEN txt IS NOT NULL THEN abs(new - old) END AS moved FROM k)
SELECT w.week, w.feature, any_value(rows)::BIGINT AS rows, 1 - any_value(held) / any_value(rows) AS missing_share,
       coalesce(max(apart), sum(moved) / 2) AS drift
FROM w LEFT JOIN d USING (week, feature) WHERE w.week > 1 GROUP BY w.week, w.feature
"""
