-- Every landed response classified as ok, malformed or http_error, with its record count.
SELECT page_id, source, entity,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' OR json_extract(body, '$.data') IS NULL THEN 'malformed'
            ELSE 'ok' END AS outcome,
       CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract(body, '$.data') IS NOT NULL
            THEN CAST(CASE json_type(body, '$.data') WHEN 'ARRAY' THEN json_array_length(body, '$.data')
                                                     WHEN 'OBJECT' THEN 1 ELSE 0 END AS INTEGER) END AS n_records
FROM api_pages
