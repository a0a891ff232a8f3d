-- Per job: title, status and application counts.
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
jp AS (
  SELECT source, r ->> 'id' AS id, timezone('UTC', try_cast(r -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ)) AS u,
         1 AS origin_rank, page_id AS tiebreak, CAST(NULL AS VARCHAR) AS stamp, r -> 'attributes' ->> 'title' AS title, r -> 'attributes' ->> 'status' AS status
  FROM (SELECT page_id, source, unnest(json_extract(body, '$.data[*]')) AS r FROM api_pages
        WHERE http_status = 200 AND json_valid(body) AND entity = 'job' AND json_type(body, '$.data') = 'ARRAY') y
  UNION ALL
  SELECT source, id, CASE WHEN attributes_updated_at NOT IN ('None', 'nan', '') THEN timezone('UTC', try_cast(attributes_updated_at AS TIMESTAMPTZ)) END,
         0, NULL, creation_dtm, attributes_title, attributes_status
  FROM current_jobs
),
jobs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, id ORDER BY u DESC NULLS LAST, origin_rank DESC,
                                                tiebreak DESC NULLS LAST, stamp DESC NULLS LAST) AS rn FROM jp) x WHERE rn = 1
),
c AS (
  SELECT source, rec -> 'relationships' -> 'job' -> 'data' ->> 'id' AS job_id, count(*) AS applications,
         count(*) FILTER (WHERE json_type(rec, '$.attributes."rejected-at"') = 'VARCHAR' AND (rec -> 'attributes' ->> 'rejected-at') <> '') AS rejected
  FROM apps GROUP BY 1, 2
)
SELECT j.source, j.id AS job_id, j.title, j.status, CAST(coalesce(c.applications, 0) AS BIGINT) AS applications,
       CAST(coalesce(c.rejected, 0) AS BIGINT) AS rejected, CAST(coalesce(c.applications, 0) - coalesce(c.rejected, 0) AS BIGINT) AS open
FROM jobs j LEFT JOIN c ON c.source = j.source AND c.job_id = j.id
