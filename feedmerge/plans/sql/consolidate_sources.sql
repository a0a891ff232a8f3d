-- Job records of active sources as one merge input.
WITH recs AS (
  SELECT page_id, source, entity,
         unnest(range(CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_array_length(body, '$.data')::BIGINT ELSE 1 END)) AS position,
         unnest(CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]')
                     ELSE [json_extract(body, '$.data')] END) AS rec
  FROM api_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') IN ('ARRAY', 'OBJECT') AND entity = 'job' AND source IN (SELECT source FROM tenants WHERE isactive = 'Y')
)
SELECT page_id, CAST(position AS INTEGER) AS position, source, rec ->> 'id' AS id,
       rec -> 'relationships' -> 'role' -> 'data' ->> 'id' AS role_id
FROM recs
