-- Daily health of the sync from its run log.
WITH r AS (SELECT DISTINCT * FROM run_log),
x AS (
  SELECT substr(start_dtm, 1, 10) AS day, log_type,
         regexp_full_match(log_message, 'Number of rows inserted: (\d+) / Updated: (\d+)') AS ok,
         log_message,
         epoch(strptime(end_dtm, '%Y-%m-%d %H:%M:%S.%g')) - epoch(strptime(start_dtm, '%Y-%m-%d %H:%M:%S.%g')) AS secs
  FROM r
)
SELECT day, count(*) AS runs,
       count(*) FILTER (WHERE log_type = 'ERROR') AS errors,
       count(*) FILTER (WHERE log_type = 'SUCCESS' AND NOT ok) AS misreported,
       CAST(coalesce(sum(CASE WHEN ok THEN CAST(regexp_extract(log_message, 'inserted: (\d+)', 1) AS BIGINT) END), 0) AS BIGINT) AS inserted,
       CAST(coalesce(sum(CASE WHEN ok THEN CAST(regexp_extract(log_message, 'Updated: (\d+)', 1) AS BIGINT) END), 0) AS BIGINT) AS updated,
       avg(secs) AS avg_seconds
FROM x GROUP BY day
