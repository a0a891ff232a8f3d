-- Every landed record stamped with its source's country and the run time.
WITH recs AS (
  SELECT page_id, source, entity,
         unnest(range(CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_array_length(body, '$.data')::BIGINT ELSE 1 END)) AS position,
         unnest(CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]')
                     ELSE [json_extract(body, '$.data')] END) AS rec
  FROM api_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') IN ('ARRAY', 'OBJECT') 
),
t AS (SELECT source, any_value(country) AS country FROM tenants GROUP BY 1)
SELECT r.page_id, CAST(r.position AS INTEGER) AS position, r.source, t.country, '2025-01-06 09:00:00.000' AS creation_dtm
FROM recs r LEFT JOIN t USING (source)
