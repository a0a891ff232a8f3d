-- Activity upsert with batch keys named differently from the target's.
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
  SELECT *, row_number() OVER (PARTITION BY source, candidate_id ORDER BY try_cast(activity_id AS BIGINT) DESC) AS k
  FROM acts WHERE try_cast(activity_id AS BIGINT) IS NOT NULL AND source IN (SELECT source FROM tenants WHERE isactive = 'Y')
),
b AS (SELECT CAST(try_cast(activity_id AS BIGINT) AS VARCHAR) AS act_key, source AS tenant, candidate_id FROM m WHERE k = 1),
t AS (
  SELECT id, source, candidate_id FROM (
    SELECT *, row_number() OVER (PARTITION BY id, source ORDER BY creation_dtm DESC) AS r FROM current_activities) x WHERE r = 1
)
SELECT coalesce(b.act_key, t.id) AS id, coalesce(b.tenant, t.source) AS source,
       CASE WHEN b.act_key IS NOT NULL THEN b.candidate_id ELSE t.candidate_id END AS candidate_id,
       CASE WHEN t.id IS NULL THEN 'insert' WHEN b.act_key IS NULL THEN 'keep' ELSE 'update' END AS action
FROM t FULL OUTER JOIN b ON t.id = b.act_key AND t.source = b.tenant
