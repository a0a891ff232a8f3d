-- Recent applications with their candidate id and display name.
WITH apps AS (
  SELECT * FROM (
    SELECT source, r ->> 'id' AS id, r AS rec, page_id,
           row_number() OVER (PARTITION BY source, r ->> 'id'
                              ORDER BY timezone('UTC', try_cast(r -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ)) DESC NULLS LAST,
                                       page_id DESC, pos DESC) AS rn
    FROM (SELECT page_id, source, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS pos,
                 unnest(json_extract(body, '$.data[*]')) AS r
          FROM api_pages WHERE http_status = 200 AND json_valid(body) AND entity = 'job_application'
            AND json_type(body, '$.data') = 'ARRAY') y) z WHERE rn = 1
),
cands AS (
  SELECT * FROM (
    SELECT source, r ->> 'id' AS id, r AS rec, page_id,
           row_number() OVER (PARTITION BY source, r ->> 'id'
                              ORDER BY timezone('UTC', try_cast(r -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ)) DESC NULLS LAST,
                                       page_id DESC, pos DESC) AS rn
    FROM (SELECT page_id, source, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS pos,
                 unnest(json_extract(body, '$.data[*]')) AS r
          FROM api_pages WHERE http_status = 200 AND json_valid(body) AND entity = 'candidate'
            AND json_type(body, '$.data') = 'ARRAY') y) z WHERE rn = 1
),
tc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, id ORDER BY creation_dtm DESC) AS r FROM current_candidates) x WHERE r = 1),
a AS (
  SELECT source, id, rec -> 'relationships' -> 'candidate' -> 'data' ->> 'id' AS candidate_id FROM apps
  WHERE timezone('UTC', try_cast(rec -> 'attributes' ->> 'created-at' AS TIMESTAMPTZ)) >= TIMESTAMP '2024-01-01 00:00:00'
),
n AS (
  SELECT a.source, a.id, a.candidate_id,
         CASE WHEN c.id IS NOT NULL THEN c.rec -> 'attributes' ->> 'first-name' ELSE tc.attributes_first_name END AS f0,
         CASE WHEN c.id IS NOT NULL THEN c.rec -> 'attributes' ->> 'last-name' ELSE tc.attributes_last_name END AS l0
  FROM a LEFT JOIN cands c ON c.source = a.source AND c.id = a.candidate_id
  LEFT JOIN tc ON tc.source = a.source AND tc.id = a.candidate_id
),
m AS (SELECT *, CASE WHEN f0 IN ('None', 'nan') THEN NULL ELSE f0 END AS f, CASE WHEN l0 IN ('None', 'nan') THEN NULL ELSE l0 END AS l FROM n),
j AS (
  SELECT source, id, candidate_id,
         replace(CASE WHEN coalesce(f, '') <> '' AND coalesce(l, '') <> '' THEN f || ' ' || l
                      WHEN coalesce(l, '') <> '' THEN l ELSE '' END, '  ', ' ') AS name
  FROM m
)
SELECT source, id AS job_application_id, candidate_id,
       coalesce(array_to_string(list_transform(regexp_extract_all(name, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
                                               lambda p: upper(p[1]) || lower(p[2:])), ''), '') AS candidate_name
FROM j
