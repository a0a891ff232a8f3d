-- Applications with the reject-reason type blanked wherever a source's batch has it.
WITH recs AS (
  SELECT page_id, source, entity,
         unnest(range(CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_array_length(body, '$.data')::BIGINT ELSE 1 END)) AS position,
         unnest(CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]')
                     ELSE [json_extract(body, '$.data')] END) AS rec
  FROM api_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') IN ('ARRAY', 'OBJECT') AND entity = 'job_application'
),
has AS (SELECT source, bool_or(json_exists(rec, '$.relationships."reject-reason".data.type')) AS h FROM recs GROUP BY 1)
SELECT r.page_id, CAST(r.position AS INTEGER) AS position, r.source, r.rec ->> 'id' AS id,
       r.rec -> 'relationships' -> 'reject-reason' -> 'data' ->> 'id' AS reject_reason_id,
       CASE WHEN h.h THEN '' END AS reject_reason_type
FROM recs r JOIN has h USING (source)
