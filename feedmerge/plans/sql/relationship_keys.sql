-- Foreign keys carried in the relationships of each resource's latest landed copy.
WITH recs AS (
  SELECT page_id, source, entity,
         unnest(range(CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_array_length(body, '$.data')::BIGINT ELSE 1 END)) AS position,
         unnest(CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]')
                     ELSE [json_extract(body, '$.data')] END) AS rec
  FROM api_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') IN ('ARRAY', 'OBJECT')
),
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, entity, rec ->> 'id' ORDER BY page_id DESC, position DESC) AS rn
                 FROM recs) x WHERE rn = 1
)
SELECT o.source, o.entity, o.rec ->> 'id' AS id, j.key AS relationship,
       json_extract_string(j.value, '$.data.id') AS target_id, json_extract_string(j.value, '$.data.type') AS target_type
FROM one o, json_each(o.rec -> 'relationships') j
WHERE json_exists(j.value, '$.data')
