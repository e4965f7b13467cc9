-- Author of each post request: a UUID userId as given, else the user with that exact handle.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, body FROM api_requests WHERE route = 'post'),
ok AS (SELECT request_id, body FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
f AS (SELECT request_id, CASE WHEN json_type(body, '$.userId') = 'VARCHAR' THEN json_extract_string(body, '$.userId') END AS uid, CASE WHEN json_type(body, '$.handle') = 'VARCHAR' THEN json_extract_string(body, '$.handle') END AS handle FROM ok)
SELECT f.request_id,
       CASE WHEN regexp_full_match(coalesce(f.uid, ''), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN f.uid ELSE u.id END AS user_id,
       CASE WHEN regexp_full_match(coalesce(f.uid, ''), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN NULL
            WHEN length(coalesce(f.handle, '')) > 0 THEN CASE WHEN u.id IS NULL THEN 'unknown_handle' END
            ELSE 'missing_user' END AS reason
FROM f LEFT JOIN users u ON u.handle = f.handle AND NOT regexp_full_match(coalesce(f.uid, ''), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
