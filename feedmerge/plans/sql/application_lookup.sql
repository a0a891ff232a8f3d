-- Each latest application with its candidate (found or not) and its job's title.
WITH apps AS (
  SELECT * FROM (
    SELECT source, r ->> 'id' AS id, r AS rec, page_id,
           row_number() OVER (PARTITION BY source, r ->> 'id'
                              ORDER BY timezone('UTC', try_cast(r -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ)) DESC NULLS LAST,
                                       page_id DESC, pos DESC) AS rn
    FROM (SELECT page_id, source, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS pos,
                 unnest(json_extract(body, '$.data[*]')) AS r
          FROM api_pages WHERE http_status = 200 AND json_valid(body) AND entity = 'job_application'
            AND json_type(body, '$.data') = 'ARRAY') y) z WHERE rn = 1
),
jobs AS (
  SELECT * FROM (
    SELECT source, r ->> 'id' AS id, r AS rec, page_id,
           row_number() OVER (PARTITION BY source, r ->> 'id'
                              ORDER BY timezone('UTC', try_cast(r -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ)) DESC NULLS LAST,
                                       page_id DESC, pos DESC) AS rn
    FROM (SELECT page_id, source, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS pos,
                 unnest(json_extract(body, '$.data[*]')) AS r
          FROM api_pages WHERE http_status = 200 AND json_valid(body) AND entity = 'job'
            AND json_type(body, '$.data') = 'ARRAY') y) z WHERE rn = 1
),
cands AS (
  SELECT * FROM (
    SELECT source, r ->> 'id' AS id, r AS rec, page_id,
           row_number() OVER (PARTITION BY source, r ->> 'id'
                              ORDER BY timezone('UTC', try_cast(r -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ)) DESC NULLS LAST,
                                       page_id DESC, pos DESC) AS rn
    FROM (SELECT page_id, source, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS pos,
                 unnest(json_extract(body, '$.data[*]')) AS r
          FROM api_pages WHERE http_status = 200 AND json_valid(body) AND entity = 'candidate'
            AND json_type(body, '$.data') = 'ARRAY') y) z WHERE rn = 1
),
known AS (SELECT source, id FROM cands UNION SELECT source, id FROM current_candidates),
tj AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, id ORDER BY creation_dtm DESC) AS r FROM current_jobs) x WHERE r = 1),
a AS (SELECT source, id, rec -> 'relationships' -> 'candidate' -> 'data' ->> 'id' AS candidate_id,
             rec -> 'relationships' -> 'job' -> 'data' ->> 'id' AS job_id FROM apps)
SELECT a.source, a.id, a.candidate_id, k.id IS NOT NULL AS candidate_found, a.job_id,
       coalesce(j.rec -> 'attributes' ->> 'title', tj.attributes_title) AS job_title
FROM a LEFT JOIN known k ON k.source = a.source AND k.id = a.candidate_id
LEFT JOIN jobs j ON j.source = a.source AND j.id = a.job_id
LEFT JOIN tj ON tj.source = a.source AND tj.id = a.job_id
