-- Candidate records grouped into persons through shared emails or phones (transitively).
WITH RECURSIVE recs AS (
  SELECT page_id, source, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS pos, unnest(json_extract(body, '$.data[*]')) AS r
  FROM api_pages WHERE http_status = 200 AND json_valid(body) AND entity = 'candidate' AND json_type(body, '$.data') = 'ARRAY'
),
versions AS (
  SELECT source, r ->> 'id' AS id, timezone('UTC', try_cast(r -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ)) AS u,
         1 AS origin_rank, page_id AS tiebreak, CAST(NULL AS VARCHAR) AS stamp, r -> 'attributes' ->> 'email' AS email, r -> 'attributes' ->> 'phone' AS phone
  FROM recs
  UNION ALL
  SELECT source, id, CASE WHEN attributes_updated_at NOT IN ('None', 'nan', '') THEN timezone('UTC', try_cast(attributes_updated_at AS TIMESTAMPTZ)) END,
         0, NULL, creation_dtm, attributes_email, attributes_phone
  FROM current_candidates
),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, id ORDER BY u DESC NULLS LAST, origin_rank DESC,
                                                tiebreak DESC NULLS LAST, stamp DESC NULLS LAST) AS rn FROM versions) x WHERE rn = 1
),
norm AS (
  SELECT source, id,
         nullif(lower(regexp_replace(CASE WHEN email IN ('None', 'nan', '') THEN NULL ELSE email END, '^\s+|\s+$', '', 'g')), '') AS e,
         CASE WHEN length(regexp_replace(CASE WHEN phone IN ('None', 'nan', '') THEN NULL ELSE phone END, '[^0-9]', '', 'g')) >= 7
              THEN regexp_replace(phone, '[^0-9]', '', 'g') END AS p
  FROM cur
),
keys AS (SELECT source, id, 'e:' || e AS k FROM norm WHERE e IS NOT NULL UNION SELECT source, id, 'p:' || p FROM norm WHERE p IS NOT NULL),
edges AS (
  SELECT a.source AS s1, a.id AS i1, b.source AS s2, b.id AS i2 FROM keys a JOIN keys b ON a.k = b.k
),
reach(s1, i1, s2, i2) AS (
  SELECT source, id, source, id FROM norm
  UNION
  SELECT r.s1, r.i1, e.s2, e.i2 FROM reach r JOIN edges e ON e.s1 = r.s2 AND e.i1 = r.i2
),
lab AS (SELECT s1 AS source, i1 AS id, min((s2, i2)) AS m FROM reach GROUP BY 1, 2),
sizes AS (SELECT m, count(*) AS n FROM lab GROUP BY 1)
SELECT l.source, l.id, l.m[1] || ':' || l.m[2] AS cluster_id, s.n AS cluster_size
FROM lab l JOIN sizes s USING (m)
