-- Greatest updated-at instant per fact target and tenant, with the default bound.
WITH tgt AS (
  SELECT 'job' AS entity, source, attributes_updated_at AS u FROM current_jobs
  UNION ALL SELECT 'job_application', source, attributes_updated_at FROM current_applications
  UNION ALL SELECT 'candidate', source, attributes_updated_at FROM current_candidates
),
per AS (
  SELECT entity, source,
         max(CASE WHEN u NOT IN ('None', 'nan', '') THEN timezone('UTC', try_cast(u AS TIMESTAMPTZ)) END) AS mark
  FROM tgt GROUP BY 1, 2
),
ents AS (SELECT unnest(['job', 'job_application', 'candidate']) AS entity)
SELECT e.entity, t.source, coalesce(p.mark, TIMESTAMP '2020-01-01 00:00:00') AS mark, p.entity IS NOT NULL AS has_rows
FROM (SELECT DISTINCT source FROM tenants) t CROSS JOIN ents e
LEFT JOIN per p ON p.entity = e.entity AND p.source = t.source
