-- The ten most frequent referring hosts over all sources (exact counts).
WITH recs AS (
  SELECT page_id, source, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS pos, unnest(json_extract(body, '$.data[*]')) AS r
  FROM api_pages WHERE http_status = 200 AND json_valid(body) AND entity = 'job_application' AND json_type(body, '$.data') = 'ARRAY'
),
apps AS (
  SELECT * FROM (
    SELECT source, r ->> 'id' AS id, r AS rec,
           row_number() OVER (PARTITION BY source, r ->> 'id'
                              ORDER BY timezone('UTC', try_cast(r -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ)) DESC NULLS LAST,
                                       page_id DESC, pos DESC) AS rn
    FROM recs) z WHERE rn = 1
),
h AS (
  SELECT CASE WHEN s IS NULL OR regexp_replace(s, '^\s+|\s+$', '', 'g') = '' THEN '(none)'
              ELSE lower(regexp_extract(regexp_replace(regexp_replace(s, '^\s+|\s+$', '', 'g'), '^[^/?#]*://', ''), '^([^/?#]*)', 1)) END AS host
  FROM (SELECT rec -> 'attributes' ->> 'referring-site' AS s FROM apps) q
),
c AS (SELECT host, count(*) AS est_applications FROM h WHERE host <> '(none)' GROUP BY 1)
SELECT host, est_applications, CAST(row_number() OVER (ORDER BY est_applications DESC, host) AS INTEGER) AS rank
FROM c ORDER BY est_applications DESC, host LIMIT 10
