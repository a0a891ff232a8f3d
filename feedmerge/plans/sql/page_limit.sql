-- Records of the first nine pages of each job_application scan.
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY scan_id, page ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM api_pages WHERE entity = 'job_application' AND page <= 9 AND http_status = 200 AND json_valid(body)
)
SELECT scan_id, source, page, CAST(pos AS INTEGER) AS position, r ->> 'id' AS id
FROM (SELECT scan_id, source, page, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS pos,
             unnest(json_extract(body, '$.data[*]')) AS r FROM c WHERE rn = 1 AND json_type(body, '$.data') = 'ARRAY') x
