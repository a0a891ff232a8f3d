-- Candidate values as staging text.
WITH recs AS (
  SELECT page_id, source, entity,
         unnest(range(CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_array_length(body, '$.data')::BIGINT ELSE 1 END)) AS position,
         unnest(CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]')
                     ELSE [json_extract(body, '$.data')] END) AS rec
  FROM api_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') IN ('ARRAY', 'OBJECT') AND entity = 'candidate'
)
SELECT page_id, CAST(position AS INTEGER) AS position, source, rec ->> 'id' AS id,
       CAST(rec -> 'attributes' -> 'sourced' AS VARCHAR) AS sourced,
       CAST(rec -> 'attributes' -> 'tags' AS VARCHAR) AS tags,
       rec -> 'attributes' ->> 'phone' AS phone, rec -> 'attributes' ->> 'email' AS email
FROM recs
