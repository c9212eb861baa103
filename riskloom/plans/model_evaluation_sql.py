"""Reference SQL (DuckDB dialect) for evaluating a logged model version against the labels."""

from riskloom.config import tuning_grid

VERSION = "v1.1.0"

PAIRS = f"""lab AS (SELECT DISTINCT seq, isFraud FROM transfers),
ms AS (SELECT DISTINCT seq, probability FROM model_scores
       WHERE model_version = '{VERSION}' AND probability IS NOT NULL),
p AS (SELECT lab.isFraud AS label, ms.probability AS score FROM lab JOIN ms ON lab.seq = ms.seq)"""

_COUNTS = """c AS (
  SELECT count(*) FILTER (WHERE label <> 1 AND score < 0.5) AS tn,
         count(*) FILTER (WHERE label <> 1 AND score >= 0.5) AS fp,
         count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn,
         count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp FROM p)"""


def _div0(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) = 0 THEN 0.0 ELSE ({num})::DOUBLE / ({den}) END)"


CONFUSION_MATRIX_SQL = f"""
WITH {PAIRS}, {_COUNTS}
SELECT CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
       CAST(tp AS BIGINT) AS tp FROM c
"""

_PR = f"""m AS (SELECT *, {_div0('tp', 'tp + fp')} AS prec, {_div0('tp', 'tp + fn')} AS rec FROM c)"""

THRESHOLD_METRICS_SQL = f"""
WITH {PAIRS}, {_COUNTS}, {_PR}
SELECT {_div0('tp + tn', 'tn + fp + fn + tp')} AS accuracy, prec AS precision, rec AS recall,
       {_div0('2 * prec * rec', 'prec + rec')} AS f1,
       {_div0('fp', 'fp + tn')} AS false_positive_rate, {_div0('fn', 'fn + tp')} AS false_negative_rate
FROM m
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {PAIRS}, {_COUNTS},
k AS (SELECT *, {_div0('tn', 'tn + fn')} AS p0, {_div0('tn', 'tn + fp')} AS r0,
             {_div0('tp', 'tp + fp')} AS p1, {_div0('tp', 'tp + fn')} AS r1,
             tn + fp AS s0, tp + fn AS s1, tn + fp + fn + tp AS total FROM c),
f AS (SELECT *, {_div0('2 * p0 * r0', 'p0 + r0')} AS f0, {_div0('2 * p1 * r1', 'p1 + r1')} AS f1 FROM k)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1_score, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, {_div0('tp + tn', 'total')}, CAST(total AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(total AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', {_div0('p0 * s0 + p1 * s1', 'total')}, {_div0('r0 * s0 + r1 * s1', 'total')},
                 {_div0('f0 * s0 + f1 * s1', 'total')}, CAST(total AS BIGINT) FROM f
"""

_GRID = "g(threshold) AS (VALUES " + ", ".join(f"({t!r}::DOUBLE)" for t in tuning_grid()) + ")"

_SWEEP = f"""{_GRID},
sc AS (SELECT threshold,
              count(*) FILTER (WHERE label = 1 AND score >= threshold) AS tp,
              count(*) FILTER (WHERE label <> 1 AND score >= threshold) AS fp,
              count(*) FILTER (WHERE label = 1 AND score < threshold) AS fn
       FROM g, p GROUP BY threshold),
sm AS (SELECT threshold, {_div0('tp', 'tp + fp')} AS precision, {_div0('tp', 'tp + fn')} AS recall FROM sc),
sw AS (SELECT threshold, precision, recall, {_div0('2 * precision * recall', 'precision + recall')} AS f1
       FROM sm)"""

THRESHOLD_SWEEP_SQL = f"""
WITH {PAIRS}, {_SWEEP}
SELECT threshold, precision, recall, f1 FROM sw
"""

BEST_GRID_THRESHOLD_SQL = f"""
WITH {PAIRS}, {_SWEEP},
b AS (SELECT threshold, f1 FROM sw ORDER BY f1 DESC, threshold LIMIT 1)
SELECT CASE WHEN f1 > 0 THEN threshold ELSE 0.5 END AS threshold,
       CASE WHEN f1 > 0 THEN f1 ELSE 0.0 END AS f1 FROM b
"""

_POINTS = """d AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos,
                  count(*) FILTER (WHERE label <> 1) AS neg FROM p GROUP BY score),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM d),
cum AS (SELECT d.score, d.pos, d.neg,
               sum(d.pos) OVER (ORDER BY d.score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tps,
               sum(d.neg) OVER (ORDER BY d.score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fps,
               tot.P, tot.N
        FROM d, tot)"""

ROC_AUC_SQL = f"""
WITH {PAIRS}, {_POINTS}
SELECT CASE WHEN max(P) > 0 AND max(N) > 0
            THEN sum(neg * ((tps - pos) + pos / 2.0)) / (max(P)::DOUBLE * max(N)) END AS roc_auc
FROM cum
"""

AVERAGE_PRECISION_SQL = f"""
WITH {PAIRS}, {_POINTS}
SELECT sum(pos::DOUBLE / P * (tps::DOUBLE / (tps + fps))) AS pr_auc FROM cum
"""

PR_CURVE_SQL = f"""
WITH {PAIRS}, {_POINTS},
pts AS (SELECT CAST(row_number() OVER (ORDER BY score) - 1 AS INTEGER) AS point,
               tps::DOUBLE / (tps + fps) AS precision, tps::DOUBLE / P AS recall,
               score AS threshold FROM cum)
SELECT point, precision, recall, threshold FROM pts
UNION ALL
SELECT CAST(count(*) AS INTEGER), 1.0, 0.0, NULL FROM pts
"""

BEST_CURVE_THRESHOLD_SQL = f"""
WITH {PAIRS}, {_POINTS},
pts AS (SELECT score AS threshold, tps::DOUBLE / (tps + fps) AS precision, tps::DOUBLE / P AS recall
        FROM cum),
f AS (SELECT *, 2 * precision * recall / (precision + recall + 1e-10) AS f1 FROM pts)
SELECT 'f1' AS metric, threshold, f1 AS value FROM (SELECT * FROM f ORDER BY f1 DESC, threshold LIMIT 1)
UNION ALL
SELECT 'precision', threshold, precision FROM (SELECT * FROM f ORDER BY precision DESC, threshold LIMIT 1)
UNION ALL
SELECT 'recall', threshold, recall FROM (SELECT * FROM f ORDER BY recall DESC, threshold LIMIT 1)
"""

ROC_CURVE_SQL = f"""
WITH {PAIRS}, {_POINTS},
nb AS (SELECT *, row_number() OVER (ORDER BY score DESC) AS k, count(*) OVER () AS m,
              lead(pos) OVER (ORDER BY score DESC) AS pos_next,
              lead(neg) OVER (ORDER BY score DESC) AS neg_next
       FROM cum),
kept AS (SELECT * FROM nb WHERE k = 1 OR k = m OR pos_next <> pos OR neg_next <> neg)
SELECT 0 AS point, 0.0 AS fpr, 0.0 AS tpr, 'inf'::DOUBLE AS threshold
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY score DESC) AS INTEGER), fps::DOUBLE / N, tps::DOUBLE / P, score
FROM kept
"""
