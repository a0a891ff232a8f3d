-- Stays in a stage: from a candidate's move into it to the next move in the same job.
WITH pages AS (
  SELECT response_id, source, regexp_extract(url, '/([^/]+)/activities$', 1) AS candidate_id,
         unnest(range(json_array_length(body, '$.data')::BIGINT)) AS position, unnest(json_extract(body, '$.data[*]')) AS a
  FROM link_pages WHERE http_status = 200 AND json_valid(body) AND url LIKE '%/activities'
),
latest AS (
  SELECT * FROM pages
  QUALIFY row_number() OVER (PARTITION BY source, candidate_id, a ->> 'id' ORDER BY response_id DESC, position DESC) = 1
),
moves AS (
  SELECT source, candidate_id, try_cast(a ->> 'id' AS BIGINT) AS n, a -> 'relationships' -> 'job' -> 'data' ->> 'id' AS job_id,
         a -> 'relationships' -> 'stage' -> 'data' ->> 'id' AS stage_id, try_cast(a -> 'attributes' ->> 'created-at' AS TIMESTAMPTZ) AS moved_at
  FROM latest WHERE (a -> 'attributes' ->> 'code') = 'stage'
),
stays AS (
  SELECT *, (epoch_us(lead(moved_at) OVER (PARTITION BY source, candidate_id, job_id ORDER BY moved_at, n)) - epoch_us(moved_at)) / 86400e6 AS days
  FROM moves WHERE moved_at IS NOT NULL AND stage_id IS NOT NULL AND job_id IS NOT NULL
)
SELECT source, job_id, stage_id, count(days) AS finished, count(*) - count(days) AS unfinished, avg(days) AS avg_days, median(days) AS median_days
FROM stays GROUP BY 1, 2, 3
