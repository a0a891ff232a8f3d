-- Candidate target rows with the text null spellings as real NULLs.
SELECT id, source, creation_dtm,
       CASE WHEN attributes_first_name IN ('None', 'nan', '') THEN NULL ELSE attributes_first_name END AS first_name,
       CASE WHEN attributes_last_name IN ('None', 'nan', '') THEN NULL ELSE attributes_last_name END AS last_name,
       CASE WHEN attributes_email IN ('None', 'nan', '') THEN NULL ELSE attributes_email END AS email,
       CASE WHEN attributes_phone IN ('None', 'nan', '') THEN NULL ELSE attributes_phone END AS phone,
       CASE WHEN relationships_user_data_id IN ('None', 'nan', '') THEN NULL ELSE relationships_user_data_id END AS user_id
FROM current_candidates
