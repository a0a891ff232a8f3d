-- Fields whose value differs between a target row and the record that replaces it.
WITH old_jobs AS (
  SELECT 'job' AS entity, source, id, unnest(map_entries(MAP {
    'type': type, 'links_careersite_job_url': links_careersite_job_url, 'links_careersite_job_internal_url': links_careersite_job_internal_url,
    'attributes_title': attributes_title, 'attributes_status': attributes_status, 'attributes_feed': attributes_feed,
    'attributes_created_at': attributes_created_at, 'attributes_updated_at': attributes_updated_at,
    'relationships_department_data_id': relationships_department_data_id, 'relationships_location_data_id': relationships_location_data_id,
    'relationships_role_data': relationships_role_data, 'relationships_role_data_id': relationships_role_data_id,
    'relationships_role_data_type': relationships_role_data_type, 'relationships_user_data_id': relationships_user_data_id})) AS f
  FROM (SELECT * FROM current_jobs QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY creation_dtm DESC) = 1)
),
old_applications AS (
  SELECT 'job_application', source, id, unnest(map_entries(MAP {
    'type': type, 'links_self': links_self, 'attributes_created_at': attributes_created_at, 'attributes_updated_at': attributes_updated_at,
    'attributes_rejected_at': attributes_rejected_at, 'attributes_changed_stage_at': attributes_changed_stage_at,
    'attributes_referring_site': attributes_referring_site, 'attributes_sourced': lower(attributes_sourced), 'attributes_cover_letter': attributes_cover_letter,
    'relationships_candidate_data_id': relationships_candidate_data_id, 'relationships_candidate_data_type': relationships_candidate_data_type,
    'relationships_job_data_id': relationships_job_data_id, 'relationships_job_data_type': relationships_job_data_type,
    'relationships_stage_data_id': relationships_stage_data_id, 'relationships_stage_data_type': relationships_stage_data_type,
    'relationships_reject_reason_data_id': relationships_reject_reason_data_id}))
  FROM (SELECT * FROM current_applications QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY creation_dtm DESC) = 1)
),
old_candidates AS (
  SELECT 'candidate', source, id, unnest(map_entries(MAP {
    'type': type, 'links_self': links_self, 'attributes_first_name': attributes_first_name, 'attributes_last_name': attributes_last_name,
    'attributes_email': attributes_email, 'attributes_phone': attributes_phone, 'attributes_tags': replace(replace(attributes_tags, '''', '"'), ', ', ','),
    'attributes_sourced': lower(attributes_sourced), 'attributes_created_at': attributes_created_at, 'attributes_updated_at': attributes_updated_at,
    'relationships_activities_links_related': relationships_activities_links_related, 'relationships_user_data': relationships_user_data,
    'relationships_user_data_id': relationships_user_data_id, 'relationships_user_data_type': relationships_user_data_type}))
  FROM (SELECT * FROM current_candidates QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY creation_dtm DESC) = 1)
),
old AS (
  SELECT entity, source, id, f.key AS field, CASE WHEN f.value NOT IN ('None', 'nan', '') THEN f.value END AS old_value
  FROM (SELECT * FROM old_jobs UNION ALL SELECT * FROM old_applications UNION ALL SELECT * FROM old_candidates)
),
marks AS (
  SELECT entity, source, max(try_cast(old_value AS TIMESTAMPTZ)) AS mark FROM (
    SELECT 'job' AS entity, source, attributes_updated_at AS old_value FROM current_jobs
    UNION ALL SELECT 'job_application', source, attributes_updated_at FROM current_applications
    UNION ALL SELECT 'candidate', source, attributes_updated_at FROM current_candidates) GROUP BY 1, 2
),
landed AS (
  SELECT page_id, source, entity, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS position, unnest(json_extract(body, '$.data[*]')) AS rec
  FROM next_pages WHERE http_status = 200 AND json_valid(body) AND entity IN ('job', 'job_application', 'candidate')
    AND source IN (SELECT source FROM tenants WHERE isactive = 'Y')
),
batch AS (
  SELECT entity, source, rec ->> 'id' AS id, rec FROM landed LEFT JOIN marks USING (entity, source)
  WHERE try_cast(rec -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ) >= coalesce(mark, TIMESTAMPTZ '2020-01-01 00:00:00+00')
  QUALIFY row_number() OVER (PARTITION BY entity, source, rec ->> 'id'
                             ORDER BY try_cast(rec -> 'attributes' ->> 'updated-at' AS TIMESTAMPTZ) DESC, page_id DESC, position DESC) = 1
),
-- Leaves of a record under the names of their columns.
leaves AS (
  SELECT batch.entity, batch.source, batch.id, replace(replace(replace(replace(t.fullkey, '$.', ''), '"', ''), '.', '_'), '-', '_') AS field, t.type, t.value
  FROM batch, json_tree(batch.rec) t
  WHERE t.fullkey NOT LIKE '%[%' AND (t.type <> 'OBJECT' OR t.value::VARCHAR = '{}')
),
new AS (
  SELECT entity, source, id, field, nullif(CASE WHEN type = 'NULL' THEN NULL WHEN type = 'VARCHAR' THEN value ->> '$' ELSE value::VARCHAR END, '') AS new_value FROM leaves
),
fields AS (SELECT DISTINCT entity, field FROM old)
SELECT b.entity, b.source, b.id, f.field, CASE WHEN o.id IS NULL THEN 'insert' ELSE 'update' END AS action, o.old_value,
       CASE WHEN n.new_value NOT IN ('None', 'nan') THEN n.new_value END AS new_value
FROM batch b JOIN fields f USING (entity)
LEFT JOIN old o ON o.entity = b.entity AND o.source = b.source AND o.id = b.id AND o.field = f.field
LEFT JOIN new n ON n.entity = b.entity AND n.source = b.source AND n.id = b.id AND n.field = f.field
WHERE o.old_value IS DISTINCT FROM (CASE WHEN n.new_value NOT IN ('None', 'nan') THEN n.new_value END)
