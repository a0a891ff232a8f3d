-- Newest candidate version per key over target rows and landed pages.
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
  SELECT source, id, updated_at, 'page' AS origin, 1 AS origin_rank, page_id AS tiebreak, CAST(NULL AS VARCHAR) AS stamp
  FROM landed WHERE entity = 'candidate'
  UNION ALL
  SELECT source, id, CASE WHEN attributes_updated_at NOT IN ('None', 'nan', '') THEN timezone('UTC', try_cast(attributes_updated_at AS TIMESTAMPTZ)) END,
         'target', 0, NULL, creation_dtm
  FROM current_candidates
)
SELECT source, id, updated_at, origin FROM (
  SELECT *, row_number() OVER (PARTITION BY source, id ORDER BY updated_at DESC NULLS LAST, origin_rank DESC,
                                 tiebreak DESC NULLS LAST, stamp DESC NULLS LAST) AS rn FROM versions) x
WHERE rn = 1
