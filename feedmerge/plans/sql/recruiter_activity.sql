-- Monthly stage moves per user and source.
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
  SELECT source, candidate_id, a -> 'relationships' -> 'user' -> 'data' ->> 'id' AS user_id,
         strftime(timezone('UTC', try_cast(a -> 'attributes' ->> 'created-at' AS TIMESTAMPTZ)), '%Y-%m') AS month
  FROM acts
)
SELECT source, user_id, month, count(*) AS moves, count(DISTINCT candidate_id) AS candidates
FROM m WHERE user_id IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2, 3
