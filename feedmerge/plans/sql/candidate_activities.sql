-- All activities of each landed candidate.
WITH acts AS (
  SELECT * FROM (
    SELECT source, candidate_id, a ->> 'id' AS activity_id, a,
           row_number() OVER (PARTITION BY source, candidate_id, a ->> 'id' ORDER BY response_id DESC, pos DESC) AS rn
    FROM (SELECT response_id, source, regexp_extract(url, '/([^/]+)/activities$', 1) AS candidate_id,
                 unnest(range(json_array_length(body, '$.data')::BIGINT)) AS pos, unnest(json_extract(body, '$.data[*]')) AS a
          FROM link_pages WHERE http_status = 200 AND json_valid(body) AND url LIKE '%/activities'
            AND json_type(body, '$.data') = 'ARRAY') y) z WHERE rn = 1
),
cands AS (
  SELECT DISTINCT source, unnest(json_extract(body, '$.data[*]')) ->> 'id' AS candidate_id
  FROM api_pages WHERE http_status = 200 AND json_valid(body) AND entity = 'candidate' AND json_type(body, '$.data') = 'ARRAY'
)
SELECT a.source, a.candidate_id, a.activity_id, a.a -> 'attributes' ->> 'code' AS code,
       a.a -> 'relationships' -> 'user' -> 'data' ->> 'id' AS user_id
FROM acts a SEMI JOIN cands c ON c.source = a.source AND c.candidate_id = a.candidate_id
