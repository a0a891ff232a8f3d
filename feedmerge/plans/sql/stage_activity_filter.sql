-- Stage-change activities of candidates' activity pages.
WITH acts AS (
  SELECT * FROM (
    SELECT source, candidate_id, a ->> 'id' AS activity_id, a,
           row_number() OVER (PARTITION BY source, candidate_id, a ->> 'id' ORDER BY response_id DESC, pos DESC) AS rn
    FROM (SELECT response_id, source, regexp_extract(url, '/([^/]+)/activities$', 1) AS candidate_id,
                 unnest(range(json_array_length(body, '$.data')::BIGINT)) AS pos, unnest(json_extract(body, '$.data[*]')) AS a
          FROM link_pages WHERE http_status = 200 AND json_valid(body) AND url LIKE '%/activities'
            AND json_type(body, '$.data') = 'ARRAY') y) z WHERE rn = 1
)
SELECT source, candidate_id, activity_id, timezone('UTC', try_cast(a -> 'attributes' ->> 'created-at' AS TIMESTAMPTZ)) AS created_at
FROM acts WHERE (a -> 'attributes' ->> 'code') = 'stage'
