-- Records of every good application page with the union of their columns.
WITH recs AS (
  SELECT page_id, source, entity,
         unnest(range(CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_array_length(body, '$.data')::BIGINT ELSE 1 END)) AS position,
         unnest(CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]')
                     ELSE [json_extract(body, '$.data')] END) AS rec
  FROM api_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') IN ('ARRAY', 'OBJECT') AND entity = 'job_application'
)
SELECT page_id, CAST(position AS INTEGER) AS position, rec ->> 'id' AS id,
       rec -> 'relationships' -> 'stage' -> 'data' ->> 'id' AS stage_id,
       rec -> 'relationships' -> 'reject-reason' -> 'data' ->> 'id' AS reject_reason_id,
       CAST(length(rec -> 'attributes' ->> 'cover-letter') AS INTEGER) AS cover_letter_len
FROM recs
