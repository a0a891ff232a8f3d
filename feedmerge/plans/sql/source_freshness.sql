-- Lag of each active source's fact targets behind what has landed.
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
ents AS (SELECT unnest(['job', 'job_application', 'candidate']) AS entity),
newest AS (SELECT entity, source, max(updated_at) AS newest_landed FROM landed GROUP BY 1, 2),
fetched AS (SELECT entity, source, max(timezone('UTC', fetched_at)) AS last_fetched_at FROM api_pages GROUP BY 1, 2)
SELECT t.source, e.entity, m.mark, n.newest_landed,
       (epoch_us(n.newest_landed) - epoch_us(m.mark)) / 3600000000.0 AS lag_hours, f.last_fetched_at
FROM (SELECT source FROM tenants WHERE isactive = 'Y') t CROSS JOIN ents e
LEFT JOIN marks m ON m.entity = e.entity AND m.source = t.source
LEFT JOIN newest n ON n.entity = e.entity AND n.source = t.source
LEFT JOIN fetched f ON f.entity = e.entity AND f.source = t.source
