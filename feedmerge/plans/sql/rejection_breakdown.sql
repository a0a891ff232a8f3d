-- Rejected applications per source and reject reason with the reason text and share.
WITH recs AS (
  SELECT page_id, source, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS position,
         unnest(json_extract(body, '$.data[*]')) AS rec
  FROM api_pages
  WHERE http_status = 200 AND json_valid(body) AND entity = 'job_application' AND json_type(body, '$.data') = 'ARRAY'
),
apps AS (
  SELECT * FROM (
    SELECT source, rec ->> 'id' AS id, rec,
           timezone('UTC', try_cast(rec -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ)) AS u,
           row_number() OVER (PARTITION BY source, rec ->> 'id'
                              ORDER BY timezone('UTC', try_cast(rec -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ)) DESC NULLS LAST,
                                       page_id DESC, position DESC) AS rn
    FROM recs) x WHERE rn = 1
),
rej AS (
  SELECT source, rec -> 'relationships' -> 'reject-reason' -> 'data' ->> 'id' AS reject_reason_id
  FROM apps WHERE json_type(rec, '$.attributes."rejected-at"') = 'VARCHAR' AND (rec -> 'attributes' ->> 'rejected-at') <> ''
),
rr AS (
  SELECT * FROM (
    SELECT source, r ->> 'id' AS id, r -> 'attributes' ->> 'reason' AS reason,
           row_number() OVER (PARTITION BY source, r ->> 'id' ORDER BY page_id DESC, pos DESC) AS rn
    FROM (SELECT source, page_id, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS pos,
                 unnest(json_extract(body, '$.data[*]')) AS r
          FROM api_pages WHERE http_status = 200 AND json_valid(body) AND entity = 'reject_reasons'
            AND json_type(body, '$.data') = 'ARRAY') y) z WHERE rn = 1
),
c AS (SELECT source, reject_reason_id, count(*) AS rejected FROM rej GROUP BY 1, 2)
SELECT c.source, c.reject_reason_id, rr.reason, c.rejected,
       c.rejected / sum(c.rejected) OVER (PARTITION BY c.source) AS share
FROM c LEFT JOIN rr ON rr.source = c.source AND rr.id = c.reject_reason_id
