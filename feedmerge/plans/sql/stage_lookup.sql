-- Stages of the current application batch, deduplicated.
WITH recs AS (
  SELECT page_id, source, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS position,
         unnest(json_extract(body, '$.data[*]')) AS rec
  FROM api_pages WHERE http_status = 200 AND json_valid(body) AND entity = 'job_application' AND json_type(body, '$.data') = 'ARRAY'
),
tgt AS (
  SELECT source, max(CASE WHEN attributes_updated_at NOT IN ('None', 'nan', '') THEN timezone('UTC', try_cast(attributes_updated_at AS TIMESTAMPTZ)) END) AS mark
  FROM current_applications GROUP BY 1
),
batch AS (
  SELECT * FROM (
    SELECT r.*, r.rec ->> 'id' AS id,
           row_number() OVER (PARTITION BY r.source, r.rec ->> 'id'
                              ORDER BY timezone('UTC', try_cast(r.rec -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ)) DESC, r.page_id DESC, r.position DESC) AS rn
    FROM recs r LEFT JOIN tgt t ON t.source = r.source
    WHERE r.source IN (SELECT source FROM tenants WHERE isactive = 'Y')
      AND timezone('UTC', try_cast(r.rec -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ)) >= coalesce(t.mark, TIMESTAMP '2020-01-01 00:00:00')
  ) x WHERE rn = 1 AND json_exists(rec, '$.relationships.stage')
),
s AS (
  SELECT l.source, json_extract(l.body, '$.data') AS d,
         row_number() OVER (PARTITION BY l.source, json_extract_string(l.body, '$.data.id') ORDER BY l.response_id DESC) AS rn
  FROM link_pages l
  WHERE l.http_status = 200 AND json_valid(l.body) AND l.url LIKE '%/stage' AND json_type(l.body, '$.data') = 'OBJECT'
    AND EXISTS (SELECT 1 FROM batch b WHERE b.source = l.source AND b.id = regexp_extract(l.url, '/([^/]+)/stage$', 1))
)
SELECT source, d ->> 'id' AS stage_id, d -> 'attributes' ->> 'name' AS name, d -> 'attributes' ->> 'stage-type' AS stage_type
FROM s WHERE rn = 1
