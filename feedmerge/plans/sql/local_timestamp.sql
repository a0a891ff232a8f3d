-- Landing time of every response as Paris wall-clock text, milliseconds truncated.
SELECT page_id, strftime(timezone('Europe/Paris', fetched_at), '%Y-%m-%d %H:%M:%S.') ||
       lpad(CAST(CAST(floor(microsecond(timezone('Europe/Paris', fetched_at)) / 1000) AS INTEGER) % 1000 AS VARCHAR), 3, '0') AS local_text
FROM api_pages
