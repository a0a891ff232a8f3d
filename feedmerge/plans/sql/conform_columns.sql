-- Job records with the listed columns, '' where a source's batch lacks them entirely.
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
),
jl AS (SELECT * FROM leaves WHERE entity = 'job'),
has AS (SELECT source, path FROM jl GROUP BY 1, 2),
jobs AS (SELECT * FROM recs WHERE entity = 'job'),
cols AS (SELECT * FROM (VALUES ('location_id', 'relationships.location.data.id'), ('role_id', 'relationships.role.data.id'),
                               ('internal_url', 'links.careersite-job-internal-url'), ('department_id', 'relationships.department.data.id'),
                               ('role_data', 'relationships.role.data'), ('role_type', 'relationships.role.data.type')) v(name, path)),
vals AS (
  SELECT j.page_id, j.position, j.source, c.name,
         CASE WHEN h.path IS NULL THEN '' ELSE l.value END AS v
  FROM jobs j CROSS JOIN cols c
  LEFT JOIN has h ON h.source = j.source AND h.path = c.path
  LEFT JOIN jl l ON l.page_id = j.page_id AND l.position = j.position AND l.path = c.path
)
SELECT j.page_id, CAST(j.position AS INTEGER) AS position, j.source, j.rec ->> 'id' AS id,
       max(v) FILTER (WHERE name = 'location_id') AS location_id, max(v) FILTER (WHERE name = 'role_id') AS role_id,
       max(v) FILTER (WHERE name = 'internal_url') AS internal_url, max(v) FILTER (WHERE name = 'department_id') AS department_id,
       max(v) FILTER (WHERE name = 'role_data') AS role_data, max(v) FILTER (WHERE name = 'role_type') AS role_type
FROM jobs j JOIN vals USING (page_id, position, source) GROUP BY j.page_id, j.position, j.source, j.rec ->> 'id'
