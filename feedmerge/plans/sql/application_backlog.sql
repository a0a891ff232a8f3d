-- Open applications at each month's end, counted afresh for every month.
WITH pages AS (
  SELECT source, rec ->> 'id' AS id, try_cast(rec -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ) AS u, 1 AS origin, page_id, position, '' AS stamp,
         rec -> 'attributes' ->> 'created-at' AS c, rec -> 'attributes' ->> 'rejected-at' AS r, rec -> 'attributes' ->> 'changed-stage-at' AS s,
         rec -> 'relationships' -> 'stage' -> 'data' ->> 'id' AS stage_id
  FROM (SELECT page_id, source, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS position, unnest(json_extract(body, '$.data[*]')) AS rec
        FROM api_pages WHERE http_status = 200 AND json_valid(body) AND entity = 'job_application')
),
versions AS (
  SELECT * FROM pages
  UNION ALL SELECT source, id, CASE WHEN attributes_updated_at NOT IN ('None', 'nan', '') THEN try_cast(attributes_updated_at AS TIMESTAMPTZ) END, 0, 0, 0, creation_dtm,
         attributes_created_at, attributes_rejected_at, attributes_changed_stage_at, relationships_stage_data_id FROM current_applications
),
apps AS (
  SELECT source, stage_id, timezone('UTC', try_cast(c AS TIMESTAMPTZ)) AS c, timezone('UTC', try_cast(r AS TIMESTAMPTZ)) AS r, timezone('UTC', try_cast(s AS TIMESTAMPTZ)) AS s
  FROM versions QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY u DESC NULLS LAST, origin DESC, page_id DESC, position DESC, stamp DESC) = 1
),
stages AS (
  SELECT source, body -> 'data' ->> 'id' AS stage_id, arg_max(body -> 'data' -> 'attributes' ->> 'stage-type', response_id) AS stage_type
  FROM link_pages WHERE http_status = 200 AND json_valid(body) AND url LIKE '%/stage' AND json_type(body, '$.data') = 'OBJECT' GROUP BY 1, 2
),
spans AS (
  SELECT source, c AS opened, CASE WHEN coalesce(r, CASE WHEN stage_type = 'hired' THEN s END) IS NOT NULL
                                   THEN greatest(c, coalesce(r, CASE WHEN stage_type = 'hired' THEN s END)) END AS closed
  FROM apps LEFT JOIN stages USING (source, stage_id) WHERE c IS NOT NULL
),
months AS (
  SELECT source, unnest(generate_series(date_trunc('month', min(opened)), (SELECT date_trunc('month', max(greatest(opened, coalesce(closed, opened)))) FROM spans), INTERVAL 1 MONTH)) AS m
  FROM spans GROUP BY source
)
SELECT source, m::DATE AS month,
       (SELECT count(*) FROM spans p WHERE p.source = months.source AND date_trunc('month', opened) = m) AS opened,
       (SELECT count(*) FROM spans p WHERE p.source = months.source AND date_trunc('month', closed) = m) AS closed,
       (SELECT count(*) FROM spans p WHERE p.source = months.source AND opened < m + INTERVAL 1 MONTH AND (closed IS NULL OR closed >= m + INTERVAL 1 MONTH)) AS open_at_end
FROM months
