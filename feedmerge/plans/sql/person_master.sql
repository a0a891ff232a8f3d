-- Persons: candidate records that share contacts, with the newest contact data and their applications.
WITH RECURSIVE recs AS (
  SELECT page_id, source, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS pos, unnest(json_extract(body, '$.data[*]')) AS r
  FROM api_pages WHERE http_status = 200 AND json_valid(body) AND entity = 'candidate' AND json_type(body, '$.data') = 'ARRAY'
),
versions AS (
  SELECT source, r ->> 'id' AS id, timezone('UTC', try_cast(r -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ)) AS u,
         1 AS origin_rank, page_id AS tiebreak, CAST(NULL AS VARCHAR) AS stamp, r -> 'attributes' ->> 'email' AS email, r -> 'attributes' ->> 'phone' AS phone,
         r -> 'attributes' ->> 'first-name' AS f, r -> 'attributes' ->> 'last-name' AS l, pos
  FROM recs
  UNION ALL
  SELECT source, id, CASE WHEN attributes_updated_at NOT IN ('None', 'nan', '') THEN timezone('UTC', try_cast(attributes_updated_at AS TIMESTAMPTZ)) END,
         0, NULL, creation_dtm, attributes_email, attributes_phone,
         CASE WHEN attributes_first_name NOT IN ('None', 'nan', '') THEN attributes_first_name END,
         CASE WHEN attributes_last_name NOT IN ('None', 'nan', '') THEN attributes_last_name END, 0
  FROM current_candidates
),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, id ORDER BY u DESC NULLS LAST, origin_rank DESC,
                                                tiebreak DESC NULLS LAST, pos DESC, stamp DESC NULLS LAST) AS rn FROM versions) x WHERE rn = 1
),
norm AS (
  SELECT source, id, u,
         replace(CASE WHEN coalesce(f, '') <> '' AND coalesce(l, '') <> '' THEN f || ' ' || l WHEN coalesce(l, '') <> '' THEN l ELSE '' END, '  ', ' ') AS joined,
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
members AS (
  SELECT m[1] || ':' || m[2] AS person_id, n.*,
         nullif(array_to_string(list_transform(regexp_extract_all(joined, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'), lambda x: upper(x[1]) || lower(x[2:])), ''), '') AS name
  FROM lab JOIN norm n USING (source, id)
),
app_versions AS (
  SELECT source, rec ->> 'id' AS id, try_cast(rec -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ) AS u, 1 AS origin, page_id, position, '' AS stamp,
         rec -> 'attributes' ->> 'created-at' AS c, rec -> 'relationships' -> 'candidate' -> 'data' ->> 'id' AS candidate_id
  FROM (SELECT page_id, source, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS position, unnest(json_extract(body, '$.data[*]')) AS rec
        FROM api_pages WHERE http_status = 200 AND json_valid(body) AND entity = 'job_application')
  UNION ALL SELECT source, id, CASE WHEN attributes_updated_at NOT IN ('None', 'nan', '') THEN try_cast(attributes_updated_at AS TIMESTAMPTZ) END, 0, 0, 0, creation_dtm,
         attributes_created_at, relationships_candidate_data_id FROM current_applications
),
apps AS (
  SELECT source, candidate_id, try_cast(c AS TIMESTAMPTZ) AS c FROM app_versions
  QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY u DESC NULLS LAST, origin DESC, page_id DESC, position DESC, stamp DESC) = 1
),
applied AS (
  SELECT person_id, count(*) AS n, min(c) AS first_at, max(c) AS last_at
  FROM apps a JOIN members m ON a.source = m.source AND a.candidate_id = m.id GROUP BY 1
)
SELECT person_id, first(name ORDER BY u DESC NULLS LAST, source, id) FILTER (name IS NOT NULL) AS name,
       first(e ORDER BY u DESC NULLS LAST, source, id) FILTER (e IS NOT NULL) AS email,
       first(p ORDER BY u DESC NULLS LAST, source, id) FILTER (p IS NOT NULL) AS phone,
       count(*) AS records, list_sort(list(DISTINCT source)) AS sources, coalesce(any_value(n), 0) AS applications,
       any_value(first_at) AS first_applied_at, any_value(last_at) AS last_applied_at
FROM members LEFT JOIN applied USING (person_id) GROUP BY person_id
