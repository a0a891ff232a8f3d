-- Staged job columns matched to the job target's columns by exact name.
WITH recs AS (
  SELECT unnest(json_extract(body, '$.data[*]')) AS rec
  FROM api_pages WHERE http_status = 200 AND json_valid(body) AND entity = 'job' AND json_type(body, '$.data') = 'ARRAY'
),
leaves AS (
  SELECT DISTINCT regexp_replace(replace(substr(j.fullkey, 3), '"', ''), '[.\-]', '_', 'g') AS column_name
  FROM recs r, json_tree(r.rec) j
  WHERE j.fullkey <> '$' AND j.fullkey NOT LIKE '%[%' AND (j.type <> 'OBJECT' OR CAST(j.value AS VARCHAR) = '{}')
),
staged AS (SELECT column_name FROM leaves UNION SELECT unnest(['country', 'source', 'creation_dtm'])),
target AS (SELECT column_name FROM information_schema.columns WHERE table_name = 'current_jobs')
SELECT coalesce(s.column_name, t.column_name) AS column_name,
       CASE WHEN s.column_name IS NOT NULL AND t.column_name IS NOT NULL THEN 'both'
            WHEN s.column_name IS NOT NULL THEN 'staged_only' ELSE 'target_only' END AS side
FROM staged s FULL OUTER JOIN target t ON s.column_name = t.column_name
