-- Validity intervals of every known application version.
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
v AS (
  SELECT DISTINCT source, id, updated_at FROM (
    SELECT source, id, updated_at FROM landed WHERE entity = 'job_application'
    UNION ALL
    SELECT source, id, CASE WHEN attributes_updated_at NOT IN ('None', 'nan', '') THEN timezone('UTC', try_cast(attributes_updated_at AS TIMESTAMPTZ)) END
    FROM current_applications) a
  WHERE updated_at IS NOT NULL
)
SELECT source, id, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       CAST(row_number() OVER w AS INTEGER) AS version_no, lead(updated_at) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY source, id ORDER BY updated_at)
