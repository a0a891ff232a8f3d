-- Known dimension records that the next, complete scans no longer hold.
WITH landed AS (
  SELECT 'then' AS run, page_id, scan_id, source, entity, page, fetched_at, http_status, body FROM api_pages
  UNION ALL SELECT 'now', page_id, scan_id, source, entity, page, fetched_at, http_status, body FROM next_pages
),
dims AS (
  SELECT *, http_status = 200 AND json_valid(body) AS good FROM landed
  WHERE entity IN ('company', 'department', 'location', 'roles', 'users', 'reject_reasons')
),
recs AS (
  SELECT run, page_id, source, entity, fetched_at, unnest(
    CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]') ELSE [json_extract(body, '$.data')] END) AS rec
  FROM dims WHERE good
),
ids AS (SELECT run, entity, source, rec ->> 'id' AS id, page_id, fetched_at, rec -> 'attributes' ->> (CASE entity WHEN 'reject_reasons' THEN 'reason' ELSE 'name' END) AS name FROM recs),
known AS (
  SELECT entity, source, id, arg_max(name, page_id) AS name, max(fetched_at) AS last_seen_at FROM ids
  WHERE run = 'then' AND source IN (SELECT source FROM tenants WHERE isactive = 'Y') GROUP BY 1, 2, 3
),
scans AS (
  SELECT entity, source, scan_id, max(CASE WHEN good THEN coalesce((body -> 'meta' ->> 'page-count')::INT, 1) END) AS pages,
         count(DISTINCT CASE WHEN good AND page >= 1 AND page <= coalesce((body -> 'meta' ->> 'page-count')::INT, 1) THEN page END) AS ok
  FROM dims WHERE run = 'now' GROUP BY 1, 2, 3
),
judged AS (SELECT entity, source FROM scans GROUP BY 1, 2 HAVING bool_and(coalesce(pages = ok, false)))
SELECT k.entity, k.source, k.id, k.name, k.last_seen_at
FROM known k JOIN judged USING (entity, source)
WHERE NOT EXISTS (SELECT 1 FROM ids n WHERE n.run = 'now' AND n.entity = k.entity AND n.source = k.source AND n.id = k.id)
