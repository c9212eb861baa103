"""Reference SQL (DuckDB dialect) for the upload header jobs, for files whose header cells are
not quoted."""

from riskloom.config import HEADER_ALIASES, SCORING_COLUMNS

_CANONICAL = "CASE lower(trim(raw)) " + " ".join(
    f"WHEN '{alias}' THEN '{name}'" for alias, name in HEADER_ALIASES.items()) + " ELSE raw END"

_HEADERS = f"""h AS (
  SELECT upload_id, string_split(rtrim(string_split(content, chr(10))[1], chr(13)), ',') AS cells
  FROM upload_batches),
c AS (SELECT upload_id, CAST(generate_subscripts(cells, 1) AS INTEGER) AS col_no,
             unnest(cells) AS raw FROM h),
n AS (SELECT upload_id, col_no, raw, {_CANONICAL} AS canonical FROM c)"""

NORMALIZE_HEADERS_SQL = f"""
WITH {_HEADERS}
SELECT upload_id, col_no, raw, canonical,
       count(*) OVER (PARTITION BY upload_id, canonical) > 1 AS conflict
FROM n
"""

REQUIRED_COLUMNS_SQL = f"""
WITH {_HEADERS},
req(column_name) AS (VALUES {", ".join(f"('{c}')" for c in SCORING_COLUMNS)}),
files AS (SELECT DISTINCT upload_id FROM upload_batches)
SELECT files.upload_id, req.column_name AS "column",
       EXISTS (SELECT 1 FROM n WHERE n.upload_id = files.upload_id
               AND n.canonical = req.column_name) AS present
FROM files, req
"""

REJECTED_UPLOADS_SQL = f"""
WITH {_HEADERS},
req(column_name, pos) AS (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(SCORING_COLUMNS))}),
files AS (SELECT DISTINCT upload_id FROM upload_batches),
missing AS (
  SELECT files.upload_id,
         list(req.column_name ORDER BY req.pos) FILTER (
           WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.upload_id = files.upload_id
                             AND n.canonical = req.column_name)) AS missing
  FROM files, req GROUP BY files.upload_id),
clash AS (SELECT upload_id, max(k) > 1 AS has_conflict
          FROM (SELECT upload_id, canonical, count(*) AS k FROM n GROUP BY 1, 2) GROUP BY 1)
SELECT m.upload_id, coalesce(m.missing, []::VARCHAR[]) AS missing, c.has_conflict
FROM missing m JOIN clash c ON m.upload_id = c.upload_id
WHERE len(coalesce(m.missing, []::VARCHAR[])) > 0 OR c.has_conflict
"""
