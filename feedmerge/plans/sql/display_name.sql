-- Display name of every candidate's latest version.
WITH cands AS (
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
n AS (
  SELECT source, id, rec -> 'attributes' ->> 'first-name' AS f, rec -> 'attributes' ->> 'last-name' AS l FROM cands
),
j AS (
  SELECT source, id,
         replace(CASE WHEN coalesce(f, '') <> '' AND coalesce(l, '') <> '' THEN f || ' ' || l
                      WHEN coalesce(l, '') <> '' THEN l ELSE '' END, '  ', ' ') AS name
  FROM n
)
SELECT source, id,
       coalesce(array_to_string(list_transform(regexp_extract_all(name, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
                                               lambda p: upper(p[1]) || lower(p[2:])), ''), '') AS display_name
FROM j
