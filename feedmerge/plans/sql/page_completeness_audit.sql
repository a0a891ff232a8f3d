-- Per landed scan: announced pages, intact pages, retries, repeats and broken bodies.
WITH p AS (
  SELECT *, http_status = 200 AND json_valid(body) AS good,
         CASE WHEN http_status = 200 AND json_valid(body) THEN
              coalesce(CAST(json_extract(body, '$.meta."page-count"') AS INTEGER),
                       CASE WHEN json_extract(body, '$.meta') IS NULL THEN 1 END) END AS pc
  FROM api_pages
),
per_page AS (
  SELECT scan_id, page, any_value(source) AS source, any_value(entity) AS entity,
         count(*) FILTER (WHERE good) AS good_n, max(pc) AS pc,
         count(*) FILTER (WHERE http_status <> 200) AS http_errors,
         count(*) FILTER (WHERE http_status = 200 AND NOT json_valid(body)) AS broken
  FROM p GROUP BY 1, 2
),
per_scan AS (
  SELECT scan_id, any_value(source) AS source, any_value(entity) AS entity, max(pc) AS page_count,
         sum(http_errors) AS http_errors, sum(broken) AS broken, sum(greatest(good_n - 1, 0)) AS repeats
  FROM per_page GROUP BY 1
),
ok AS (
  SELECT s.scan_id, count(*) AS pages_ok FROM per_page pp JOIN per_scan s USING (scan_id)
  WHERE pp.good_n > 0 AND pp.page BETWEEN 1 AND s.page_count GROUP BY 1
)
SELECT s.scan_id, s.source, s.entity, CAST(s.page_count AS INTEGER) AS page_count,
       CAST(CASE WHEN s.page_count IS NOT NULL THEN coalesce(ok.pages_ok, 0) END AS INTEGER) AS pages_ok,
       CAST(s.page_count - CASE WHEN s.page_count IS NOT NULL THEN coalesce(ok.pages_ok, 0) END AS INTEGER) AS pages_missing,
       CAST(s.http_errors AS BIGINT), CAST(s.broken AS BIGINT), CAST(s.repeats AS BIGINT),
       s.page_count - coalesce(ok.pages_ok, 0) = 0 AS complete
FROM per_scan s LEFT JOIN ok USING (scan_id)
