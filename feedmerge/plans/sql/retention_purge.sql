-- Every candidate row after the purge, with its last contact and the number of letters removed.
WITH texts AS (
  SELECT source, id, unnest([attributes_created_at, attributes_updated_at]) AS t FROM current_candidates
  UNION ALL
  SELECT source, relationships_candidate_data_id,
         unnest([attributes_created_at, attributes_updated_at, attributes_changed_stage_at, attributes_rejected_at]) FROM current_applications
  UNION ALL
  SELECT source, candidate_id, attributes_created_at FROM current_activities
),
last AS (
  SELECT source, id, max(CASE WHEN t NOT IN ('None', 'nan', '') THEN try_cast(t AS TIMESTAMPTZ) END) AS contact FROM texts GROUP BY 1, 2
),
letters AS (
  SELECT source, relationships_candidate_data_id AS id, count(*) AS n FROM current_applications
  WHERE attributes_cover_letter NOT IN ('None', 'nan', '') GROUP BY 1, 2
),
judged AS (
  SELECT c.*, l.contact, coalesce(l.contact < TIMESTAMPTZ '2023-01-01 00:00:00+00', false) AS expired, coalesce(n, 0) AS n
  FROM current_candidates c LEFT JOIN last l USING (source, id) LEFT JOIN letters USING (source, id)
)
SELECT source, id, contact AS last_contact_at, expired,
       CASE WHEN NOT expired THEN attributes_first_name END AS first_name, CASE WHEN NOT expired THEN attributes_last_name END AS last_name,
       CASE WHEN NOT expired THEN attributes_email END AS email, CASE WHEN NOT expired THEN attributes_phone END AS phone,
       CASE WHEN NOT expired THEN attributes_tags END AS tags, CASE WHEN expired THEN n ELSE 0 END AS letters_removed
FROM judged
