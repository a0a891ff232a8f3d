-- Latest jobs published on the public or internal feed.
WITH recs AS (
  SELECT page_id, source, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS position,
         unnest(json_extract(body, '$.data[*]')) AS rec
  FROM api_pages WHERE http_status = 200 AND json_valid(body) AND entity = 'job' AND json_type(body, '$.data') = 'ARRAY'
),
jobs AS (
  SELECT * FROM (
    SELECT source, rec ->> 'id' AS id, rec,
           row_number() OVER (PARTITION BY source, rec ->> 'id'
                              ORDER BY timezone('UTC', try_cast(rec -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ)) DESC NULLS LAST,
                                       page_id DESC, position DESC) AS rn
    FROM recs) x WHERE rn = 1
)
SELECT source, id, rec -> 'attributes' ->> 'status' AS status, rec -> 'attributes' ->> 'feed' AS feed
FROM jobs WHERE (rec -> 'attributes' ->> 'feed') IN ('public', 'internal')
