-- Latest applications created on or after 2024-01-01T00:00:00Z.
WITH recs AS (
  SELECT page_id, source, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS position,
         unnest(json_extract(body, '$.data[*]')) AS rec
  FROM api_pages
  WHERE http_status = 200 AND json_valid(body) AND entity = 'job_application' AND json_type(body, '$.data') = 'ARRAY'
),
apps AS (
  SELECT * FROM (
    SELECT source, rec ->> 'id' AS id, rec,
           timezone('UTC', try_cast(rec -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ)) AS u,
           row_number() OVER (PARTITION BY source, rec ->> 'id'
                              ORDER BY timezone('UTC', try_cast(rec -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ)) DESC NULLS LAST,
                                       page_id DESC, position DESC) AS rn
    FROM recs) x WHERE rn = 1
),
x AS (SELECT source, id, timezone('UTC', try_cast(rec -> 'attributes' ->> 'created-at' AS TIMESTAMPTZ)) AS created_at FROM apps)
SELECT source, id, created_at FROM x WHERE created_at >= TIMESTAMP '2024-01-01 00:00:00'
