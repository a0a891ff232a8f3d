-- Landed fact records below the watermark, older than the stored version, and before 2020.
WITH recs AS (
  SELECT page_id, source, entity,
         unnest(range(CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_array_length(body, '$.data')::BIGINT ELSE 1 END)) AS position,
         unnest(CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]')
                     ELSE [json_extract(body, '$.data')] END) AS rec
  FROM api_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') IN ('ARRAY', 'OBJECT')
),
landed AS (
  SELECT page_id, position, source, entity, rec ->> 'id' AS id, rec,
         timezone('UTC', try_cast(rec -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ)) AS updated_at
  FROM recs
),
tgt AS (
  SELECT 'job' AS entity, source, id, attributes_updated_at AS u FROM current_jobs
  UNION ALL SELECT 'job_application', source, id, attributes_updated_at FROM current_applications
  UNION ALL SELECT 'candidate', source, id, attributes_updated_at FROM current_candidates
),
tv AS (SELECT entity, source, id, CASE WHEN u NOT IN ('None', 'nan', '') THEN timezone('UTC', try_cast(u AS TIMESTAMPTZ)) END AS updated_at FROM tgt),
marks AS (SELECT entity, source, max(updated_at) AS mark FROM tv GROUP BY 1, 2),
stored AS (SELECT entity, source, id, max(updated_at) AS s FROM tv GROUP BY 1, 2, 3)
SELECT l.entity, l.source, count(*) AS landed,
       count(*) FILTER (WHERE l.updated_at < coalesce(m.mark, TIMESTAMP '2020-01-01 00:00:00')) AS below_mark,
       count(*) FILTER (WHERE l.updated_at < s.s) AS older_than_stored,
       count(*) FILTER (WHERE l.updated_at < TIMESTAMP '2020-01-01 00:00:00') AS pre_2020
FROM landed l
LEFT JOIN marks m ON m.entity = l.entity AND m.source = l.source
LEFT JOIN stored s ON s.entity = l.entity AND s.source = l.source AND s.id = l.id
WHERE l.entity IN ('job', 'job_application', 'candidate') AND l.updated_at IS NOT NULL
GROUP BY 1, 2
