-- Newest landed version of every candidate.
WITH recs AS (
  SELECT page_id, source, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS position,
         unnest(json_extract(body, '$.data[*]')) AS rec
  FROM api_pages WHERE http_status = 200 AND json_valid(body) AND entity = 'candidate' AND json_type(body, '$.data') = 'ARRAY'
),
v AS (SELECT *, rec ->> 'id' AS id, timezone('UTC', try_cast(rec -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ)) AS updated_at FROM recs)
SELECT source, id, updated_at, page_id FROM (
  SELECT *, row_number() OVER (PARTITION BY source, id ORDER BY updated_at DESC NULLS LAST, page_id DESC, position DESC) AS rn FROM v) x
WHERE rn = 1
