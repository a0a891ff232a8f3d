-- The latest good company response of each source.
WITH c AS (
  SELECT source, json_extract(body, '$.data') AS d,
         row_number() OVER (PARTITION BY source ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM api_pages
  WHERE entity = 'company' AND http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'OBJECT'
)
SELECT source, d ->> 'id' AS company_id, d -> 'attributes' ->> 'name' AS name,
       d -> 'attributes' ->> 'website' AS website, d -> 'attributes' ->> 'locale' AS locale
FROM c WHERE rn = 1
