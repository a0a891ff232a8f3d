-- Latest applications with empty or missing date and referrer attributes as ''.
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
)
SELECT source, id,
  CASE WHEN json_type(rec, '$.attributes."created-at"') = 'VARCHAR' AND (rec -> 'attributes' ->> 'created-at') <> '' THEN rec -> 'attributes' ->> 'created-at' ELSE '' END AS created_at,
  CASE WHEN json_type(rec, '$.attributes."referring-site"') = 'VARCHAR' AND (rec -> 'attributes' ->> 'referring-site') <> '' THEN rec -> 'attributes' ->> 'referring-site' ELSE '' END AS referring_site,
  CASE WHEN json_type(rec, '$.attributes."rejected-at"') = 'VARCHAR' AND (rec -> 'attributes' ->> 'rejected-at') <> '' THEN rec -> 'attributes' ->> 'rejected-at' ELSE '' END AS rejected_at,
  CASE WHEN json_type(rec, '$.attributes."updated-at"') = 'VARCHAR' AND (rec -> 'attributes' ->> 'updated-at') <> '' THEN rec -> 'attributes' ->> 'updated-at' ELSE '' END AS updated_at,
  CASE WHEN json_type(rec, '$.attributes."changed-stage-at"') = 'VARCHAR' AND (rec -> 'attributes' ->> 'changed-stage-at') <> '' THEN rec -> 'attributes' ->> 'changed-stage-at' ELSE '' END AS changed_stage_at
FROM apps
