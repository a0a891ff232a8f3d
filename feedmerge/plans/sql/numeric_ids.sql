-- Activity and candidate ids as 64-bit integers.
SELECT response_id, CAST(pos AS INTEGER) AS position, source, try_cast(a ->> 'id' AS BIGINT) AS activity_id,
       try_cast(regexp_extract(url, '/([^/]+)/activities$', 1) AS BIGINT) AS candidate_id
FROM (SELECT response_id, source, url, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS pos,
             unnest(json_extract(body, '$.data[*]')) AS a
      FROM link_pages WHERE http_status = 200 AND json_valid(body) AND url LIKE '%/activities'
        AND json_type(body, '$.data') = 'ARRAY') x
