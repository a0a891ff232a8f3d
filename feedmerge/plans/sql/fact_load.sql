-- Keys of the fact targets and of the incremental batch, with the merge action.
WITH recs AS (
  SELECT page_id, source, entity,
         unnest(range(json_array_length(body, '$.data')::BIGINT)) AS position,
         unnest(json_extract(body, '$.data[*]')) AS rec
  FROM api_pages
  WHERE http_status = 200 AND json_valid(body) AND entity IN ('job', 'job_application', 'candidate')
),
landed AS (
  SELECT page_id, position, source, entity, rec ->> 'id' AS id,
         timezone('UTC', try_cast(rec -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ)) AS updated_at
  FROM recs
),
tgt AS (
  SELECT 'job' AS entity, source, id, attributes_updated_at AS u FROM current_jobs
  UNION ALL SELECT 'job_application', source, id, attributes_updated_at FROM current_applications
  UNION ALL SELECT 'candidate', source, id, attributes_updated_at FROM current_candidates
),
tkeys AS (
  SELECT entity, source, id,
         max(CASE WHEN u NOT IN ('None', 'nan', '') THEN timezone('UTC', try_cast(u AS TIMESTAMPTZ)) END) AS updated_at
  FROM tgt GROUP BY 1, 2, 3
),
marks AS (SELECT entity, source, max(updated_at) AS mark FROM tkeys GROUP BY 1, 2),
batch AS (
  SELECT entity, source, id, updated_at FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.entity, l.source, l.id
                                   ORDER BY l.updated_at DESC, l.page_id DESC, l.position DESC) AS rn
    FROM landed l
    LEFT JOIN marks m ON m.entity = l.entity AND m.source = l.source
    WHERE l.source IN (SELECT source FROM tenants WHERE isactive = 'Y')
      AND l.updated_at >= coalesce(m.mark, TIMESTAMP '2020-01-01 00:00:00')
  ) x WHERE rn = 1
)
SELECT coalesce(b.entity, t.entity) AS entity, coalesce(b.source, t.source) AS source, coalesce(b.id, t.id) AS id,
       CASE WHEN b.id IS NOT NULL THEN b.updated_at ELSE t.updated_at END AS updated_at,
       CASE WHEN t.id IS NULL THEN 'insert' WHEN b.id IS NULL THEN 'keep' ELSE 'update' END AS action
FROM tkeys t FULL OUTER JOIN batch b ON t.entity = b.entity AND t.source = b.source AND t.id = b.id
