-- Hourly responses and errors per source over both landed tables.
WITH r AS (
  SELECT source, fetched_at, http_status FROM api_pages
  UNION ALL SELECT source, fetched_at, http_status FROM link_pages
)
SELECT source, date_trunc('hour', timezone('UTC', fetched_at)) AS window_start,
       count(*) AS responses, count(*) FILTER (WHERE http_status <> 200) AS errors
FROM r GROUP BY 1, 2
