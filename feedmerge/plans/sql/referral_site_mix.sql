-- Applications per source and referring host, with the host's share of the source.
WITH recs AS (
  SELECT page_id, source, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS position,
         unnest(json_extract(body, '$.data[*]')) AS rec
  FROM api_pages
  WHERE http_status = 200 AND json_valid(body) AND entity = 'job_application' AND json_type(body, '$.data') = 'ARRAY'
),
apps AS (
  SELECT * FROM (
    SELECT source, rec ->> 'id' AS id, rec,
           timezone('UTC', try_cast(rec -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ)) AS u,
           row_number() OVER (PARTITION BY source, rec ->> 'id'
                              ORDER BY timezone('UTC', try_cast(rec -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ)) DESC NULLS LAST,
                                       page_id DESC, position DESC) AS rn
    FROM recs) x WHERE rn = 1
),
h AS (SELECT source, CASE WHEN trim(s) IS NULL OR regexp_replace(s, '^\s+|\s+$', '', 'g') = '' THEN '(none)'
            ELSE lower(regexp_extract(regexp_replace(regexp_replace(s, '^\s+|\s+$', '', 'g'), '^[^/?#]*://', ''), '^([^/?#]*)', 1)) END AS host FROM (SELECT source, rec -> 'attributes' ->> 'referring-site' AS s FROM apps) q),
c AS (SELECT source, host, count(*) AS applications FROM h GROUP BY 1, 2)
SELECT source, host, applications, applications / sum(applications) OVER (PARTITION BY source) AS share FROM c
