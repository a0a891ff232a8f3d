-- Landed records kept by the incremental filter (facts at or after the mark, all dimensions).
WITH recs AS (
  SELECT page_id, source, entity,
         unnest(range(CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_array_length(body, '$.data')::BIGINT ELSE 1 END)) AS position,
         unnest(CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]')
                     ELSE [json_extract(body, '$.data')] END) AS rec
  FROM api_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') IN ('ARRAY', 'OBJECT')
),
landed AS (
  SELECT page_id, position, source, entity, rec ->> 'id' AS id,
         timezone('UTC', try_cast(rec -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ)) AS updated_at
  FROM recs
),
tgt AS (
  SELECT 'job' AS entity, source, attributes_updated_at AS u FROM current_jobs
  UNION ALL SELECT 'job_application', source, attributes_updated_at FROM current_applications
  UNION ALL SELECT 'candidate', source, attributes_updated_at FROM current_candidates
),
marks AS (
  SELECT entity, source,
         max(CASE WHEN u NOT IN ('None', 'nan', '') THEN timezone('UTC', try_cast(u AS TIMESTAMPTZ)) END) AS mark
  FROM tgt GROUP BY 1, 2
)
SELECT l.page_id, CAST(l.position AS INTEGER) AS position, l.source, l.entity, l.id
FROM landed l LEFT JOIN marks m ON m.entity = l.entity AND m.source = l.source
WHERE l.entity NOT IN ('job', 'job_application', 'candidate')
   OR l.updated_at >= coalesce(m.mark, TIMESTAMP '2020-01-01 00:00:00')
