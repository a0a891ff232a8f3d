-- Distinct stages of active sources reached through stage links.
WITH s AS (
  SELECT source, json_extract(body, '$.data') AS d,
         row_number() OVER (PARTITION BY source, json_extract_string(body, '$.data.id') ORDER BY response_id DESC) AS rn
  FROM link_pages
  WHERE http_status = 200 AND json_valid(body) AND url LIKE '%/stage' AND json_type(body, '$.data') = 'OBJECT'
    AND source IN (SELECT source FROM tenants WHERE isactive = 'Y')
)
SELECT source, d ->> 'id' AS stage_id, d -> 'attributes' ->> 'name' AS name, d -> 'attributes' ->> 'stage-type' AS stage_type,
       CAST(d -> 'attributes' -> 'row-order' AS INTEGER) AS row_order, d -> 'relationships' -> 'job' -> 'data' ->> 'id' AS job_id
FROM s WHERE rn = 1
