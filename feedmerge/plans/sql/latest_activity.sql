-- Per candidate, the kept stage activity with the greatest numeric id.
WITH r AS (SELECT DISTINCT * FROM current_activities),
x AS (SELECT *, try_cast(id AS BIGINT) AS n FROM r WHERE try_cast(id AS BIGINT) IS NOT NULL),
y AS (SELECT *, row_number() OVER (PARTITION BY source, candidate_id ORDER BY n DESC, creation_dtm DESC) AS rn FROM x)
SELECT source, candidate_id, n AS activity_id, timezone('UTC', try_cast(attributes_created_at AS TIMESTAMPTZ)) AS created_at
FROM y WHERE rn = 1
