-- One row per resource of the chosen (latest good) response of each scan page.
WITH good AS (
  SELECT *, row_number() OVER (PARTITION BY scan_id, page ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM api_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
),
chosen AS (SELECT * FROM good WHERE rn = 1)
SELECT scan_id, source, entity, page, CAST(position AS INTEGER) AS position, rec ->> 'id' AS id, rec ->> 'type' AS type,
       CAST(json_extract(body, '$.meta."page-count"') AS INTEGER) AS page_count
FROM (SELECT *, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS position,
             unnest(json_extract(body, '$.data[*]')) AS rec FROM chosen) x
