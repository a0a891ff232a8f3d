-- Each candidate's stage moves in time order.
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
  SELECT source, candidate_id, timezone('UTC', try_cast(a -> 'attributes' ->> 'created-at' AS TIMESTAMPTZ)) AS t,
         try_cast(activity_id AS BIGINT) AS n, a -> 'relationships' -> 'stage' -> 'data' ->> 'id' AS stage_id
  FROM acts
)
SELECT source, candidate_id, list(stage_id ORDER BY t NULLS LAST, n NULLS LAST) AS stage_path,
       CAST(count(*) AS INTEGER) AS n_moves, min(t) AS first_at, max(t) AS last_at
FROM m GROUP BY 1, 2
