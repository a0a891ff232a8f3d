-- Staged activities after replacing the sources present in the new batch.
WITH acts AS (
  SELECT * FROM (
    SELECT source, candidate_id, a ->> 'id' AS activity_id, a,
           row_number() OVER (PARTITION BY source, candidate_id, a ->> 'id' ORDER BY response_id DESC, pos DESC) AS rn
    FROM (SELECT response_id, source, regexp_extract(url, '/([^/]+)/activities$', 1) AS candidate_id,
                 unnest(range(json_array_length(body, '$.data')::BIGINT)) AS pos, unnest(json_extract(body, '$.data[*]')) AS a
          FROM link_pages WHERE http_status = 200 AND json_valid(body) AND url LIKE '%/activities'
            AND json_type(body, '$.data') = 'ARRAY') y) z WHERE rn = 1 AND (a -> 'attributes' ->> 'code') = 'stage'
),
m AS (
  SELECT *, row_number() OVER (PARTITION BY source, candidate_id ORDER BY try_cast(activity_id AS BIGINT) DESC) AS k
  FROM acts WHERE try_cast(activity_id AS BIGINT) IS NOT NULL AND source IN (SELECT source FROM tenants WHERE isactive = 'Y')
),
b AS (SELECT source, CAST(try_cast(activity_id AS BIGINT) AS VARCHAR) AS id, candidate_id FROM m WHERE k = 1)
SELECT DISTINCT source, id, candidate_id FROM (
  SELECT source, id, candidate_id FROM b
  UNION ALL
  SELECT source, id, candidate_id FROM current_activities WHERE source NOT IN (SELECT source FROM b)
) u
