-- Distinct dimension records of active sources, latest landing wins.
WITH recs AS (
  SELECT page_id, source, entity,
         unnest(range(CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_array_length(body, '$.data')::BIGINT ELSE 1 END)) AS position,
         unnest(CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]')
                     ELSE [json_extract(body, '$.data')] END) AS rec
  FROM api_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') IN ('ARRAY', 'OBJECT')
    AND entity IN ('company', 'department', 'location', 'roles', 'users', 'reject_reasons')
    AND source IN (SELECT source FROM tenants WHERE isactive = 'Y')
),
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entity, source, rec ->> 'id' ORDER BY page_id DESC, position DESC) AS rn
                 FROM recs) x WHERE rn = 1
)
SELECT entity, source, rec ->> 'id' AS id,
       CASE WHEN entity = 'reject_reasons' THEN rec -> 'attributes' ->> 'reason' ELSE rec -> 'attributes' ->> 'name' END AS name,
       CASE WHEN entity = 'users' THEN rec -> 'relationships' -> 'department' -> 'data' ->> 'id' END AS department_id,
       CASE WHEN entity = 'users' THEN rec -> 'relationships' -> 'location' -> 'data' ->> 'id' END AS location_id
FROM one
