-- Every landed resource as dot-joined leaf paths with text values.
WITH recs AS (
  SELECT page_id, source, entity,
         unnest(range(CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_array_length(body, '$.data')::BIGINT ELSE 1 END)) AS position,
         unnest(CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]')
                     ELSE [json_extract(body, '$.data')] END) AS rec
  FROM api_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') IN ('ARRAY', 'OBJECT')
),
leaves AS (
  SELECT r.page_id, r.position, r.source, r.entity, r.rec ->> 'id' AS id,
         replace(substr(j.fullkey, 3), '"', '') AS path,
         CASE WHEN j.type = 'NULL' THEN NULL WHEN j.type = 'VARCHAR' THEN json_extract_string(j.value, '$') ELSE CAST(j.value AS VARCHAR) END AS value
  FROM recs r, json_tree(r.rec) j
  WHERE j.fullkey <> '$' AND j.fullkey NOT LIKE '%[%' AND (j.type <> 'OBJECT' OR CAST(j.value AS VARCHAR) = '{}')
)
SELECT page_id, CAST(position AS INTEGER) AS position, source, entity, id, path, value FROM leaves
