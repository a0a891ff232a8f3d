-- Applications pointing to a candidate or job unknown for the same source.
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
versions AS (
  SELECT source, id, updated_at, 1 AS origin_rank, page_id AS tiebreak, CAST(NULL AS VARCHAR) AS stamp,
         rec -> 'relationships' -> 'candidate' -> 'data' ->> 'id' AS candidate_id,
         rec -> 'relationships' -> 'job' -> 'data' ->> 'id' AS job_id
  FROM landed WHERE entity = 'job_application'
  UNION ALL
  SELECT source, id, CASE WHEN attributes_updated_at NOT IN ('None', 'nan', '') THEN timezone('UTC', try_cast(attributes_updated_at AS TIMESTAMPTZ)) END,
         0, NULL, creation_dtm, relationships_candidate_data_id, relationships_job_data_id
  FROM current_applications
),
apps AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, id ORDER BY updated_at DESC NULLS LAST, origin_rank DESC,
                                                tiebreak DESC NULLS LAST, stamp DESC NULLS LAST) AS rn FROM versions) x WHERE rn = 1
),
refs AS (
  SELECT source, id AS application_id, 'candidate' AS relationship, candidate_id AS target_id FROM apps
  UNION ALL SELECT source, id, 'job', job_id FROM apps
),
known AS (
  SELECT source, 'candidate' AS relationship, id FROM landed WHERE entity = 'candidate'
  UNION SELECT source, 'candidate', id FROM current_candidates
  UNION SELECT source, 'job', id FROM landed WHERE entity = 'job'
  UNION SELECT source, 'job', id FROM current_jobs
)
SELECT r.source, r.application_id, r.relationship, r.target_id FROM refs r
WHERE r.target_id IS NOT NULL AND r.target_id NOT IN ('None', 'nan', '')
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.source = r.source AND k.relationship = r.relationship AND k.id = r.target_id)
