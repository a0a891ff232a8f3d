-- Active sources paired with all nine entities and their request options.
WITH e AS (SELECT * FROM (VALUES
  ('company', 'DIM', false, NULL, NULL, false), ('department', 'DIM', false, NULL, NULL, true),
  ('location', 'DIM', false, NULL, NULL, true), ('roles', 'DIM', false, NULL, NULL, true),
  ('users', 'DIM', false, 'department,location', NULL, true), ('reject_reasons', 'DIM', false, NULL, NULL, true),
  ('job', 'FACT', true, 'department,location,role,user', 'updated-at', true),
  ('job_application', 'FACT', true, 'candidate,job,stage,reject-reason', 'updated-at', true),
  ('candidate', 'FACT', true, 'activities', 'updated-at', true)) v(entity, entity_class, incremental, include, sort, paged))
SELECT t.source, e.entity, e.entity_class, e.incremental, e.include, e.sort, e.paged
FROM tenants t CROSS JOIN e WHERE t.isactive = 'Y'
