-- Applications per source by current stage type, with rejected counts.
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
stage_resp AS (
  SELECT * FROM (
    SELECT source, regexp_extract(url, '/([^/]+)/stage$', 1) AS id, body,
           row_number() OVER (PARTITION BY source, regexp_extract(url, '/([^/]+)/stage$', 1) ORDER BY response_id DESC) AS rn
    FROM link_pages WHERE http_status = 200 AND json_valid(body) AND url LIKE '%/stage') x WHERE rn = 1
),
staged AS (
  SELECT a.*, CASE WHEN json_exists(a.rec, '$.relationships.stage')
                   THEN coalesce(json_extract_string(s.body, '$.data.attributes."stage-type"'), 'none') ELSE 'none' END AS stage_type,
         coalesce(json_type(a.rec, '$.attributes."rejected-at"') = 'VARCHAR' AND (a.rec -> 'attributes' ->> 'rejected-at') <> '', false) AS rejected
  FROM apps a LEFT JOIN stage_resp s ON s.source = a.source AND s.id = a.id
)
SELECT source, stage_type, count(*) AS applications, count(*) FILTER (WHERE rejected) AS rejected
FROM staged GROUP BY 1, 2
