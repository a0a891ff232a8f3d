-- Per candidate of an active source, the stage activity with the greatest numeric id.
WITH acts AS (
  SELECT * FROM (
    SELECT response_id, source, candidate_id, a ->> 'id' AS activity_id, a,
           row_number() OVER (PARTITION BY source, candidate_id, a ->> 'id' ORDER BY response_id DESC, pos DESC) AS rn
    FROM (SELECT response_id, source, regexp_extract(url, '/([^/]+)/activities$', 1) AS candidate_id,
                 unnest(range(json_array_length(body, '$.data')::BIGINT)) AS pos, unnest(json_extract(body, '$.data[*]')) AS a
          FROM link_pages WHERE http_status = 200 AND json_valid(body) AND url LIKE '%/activities'
            AND json_type(body, '$.data') = 'ARRAY') y) z WHERE rn = 1 AND (a -> 'attributes' ->> 'code') = 'stage'
),
m AS (
  SELECT *, try_cast(activity_id AS BIGINT) AS n,
         row_number() OVER (PARTITION BY source, candidate_id ORDER BY try_cast(activity_id AS BIGINT) DESC) AS k
  FROM acts WHERE try_cast(activity_id AS BIGINT) IS NOT NULL
    AND source IN (SELECT source FROM tenants WHERE isactive = 'Y')
)
SELECT source, candidate_id, n AS activity_id, timezone('UTC', try_cast(a -> 'attributes' ->> 'created-at' AS TIMESTAMPTZ)) AS created_at,
       a -> 'relationships' -> 'stage' -> 'data' ->> 'id' AS stage_id, a -> 'relationships' -> 'job' -> 'data' ->> 'id' AS job_id,
       a -> 'relationships' -> 'user' -> 'data' ->> 'id' AS user_id
FROM m WHERE k = 1
