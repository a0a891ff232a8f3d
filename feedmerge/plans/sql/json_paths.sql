-- Page count, record count, first related link and error status of every landed response.
WITH resp AS (
  SELECT 'api' AS origin, page_id AS row_id, body FROM api_pages
  UNION ALL SELECT 'link', response_id, body FROM link_pages
),
elems AS (
  SELECT r.origin, r.row_id, e.id AS eid, e.value AS el
  FROM resp r, json_each(CASE WHEN json_valid(r.body) AND json_type(r.body, '$.data') = 'ARRAY' THEN json_extract(r.body, '$.data') END) e
  UNION ALL
  SELECT origin, row_id, 0, json_extract(body, '$.data') FROM resp
  WHERE json_valid(body) AND json_type(body, '$.data') = 'OBJECT'
),
rel AS (
  SELECT x.origin, x.row_id, x.eid, j.id AS rid, json_extract_string(j.value, '$.links.related') AS related
  FROM elems x, json_each(x.el -> 'relationships') j
  WHERE json_extract_string(j.value, '$.links.related') IS NOT NULL
),
first AS (SELECT origin, row_id, arg_min(related, (eid, rid)) AS first_related FROM rel GROUP BY 1, 2)
SELECT r.origin, r.row_id,
       CASE WHEN json_valid(r.body) THEN try_cast(json_extract(r.body, '$.meta."page-count"') AS INTEGER) END AS page_count,
       CASE WHEN json_valid(r.body) THEN try_cast(json_extract(r.body, '$.meta."record-count"') AS INTEGER) END AS record_count,
       f.first_related,
       CASE WHEN json_valid(r.body) THEN json_extract_string(r.body, '$.errors[0].status') END AS error_status
FROM resp r LEFT JOIN first f USING (origin, row_id)
