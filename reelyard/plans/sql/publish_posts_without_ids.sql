-- New posts from valid post requests with a resolvable, known author (the generated id is left out).
WITH r AS (SELECT DISTINCT ON (request_id) request_id, received_at, body FROM api_requests WHERE route = 'post'),
ok AS (SELECT * FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
f AS (
  SELECT request_id, received_at, CASE WHEN json_type(body, '$.userId') = 'VARCHAR' THEN json_extract_string(body, '$.userId') END AS uid, CASE WHEN json_type(body, '$.handle') = 'VARCHAR' THEN json_extract_string(body, '$.handle') END AS handle, CASE WHEN json_type(body, '$.title') = 'VARCHAR' THEN json_extract_string(body, '$.title') END AS title,
         CASE WHEN json_type(body, '$.description') = 'VARCHAR' THEN json_extract_string(body, '$.description') END AS description, json_type(body, '$.userId') AS uid_t, json_type(body, '$.handle') AS h_t,
         json_type(body, '$.description') AS d_t
  FROM ok),
v AS (
  SELECT * FROM f
  WHERE (uid_t IS NULL OR regexp_full_match(coalesce(uid, ''), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
    AND (h_t IS NULL OR coalesce((length(handle) + length(regexp_replace(handle, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) >= 1, false))
    AND coalesce((length(title) + length(regexp_replace(title, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) >= 1, false)
    AND (d_t IS NULL OR d_t = 'VARCHAR')),
a AS (
  SELECT v.*, CASE WHEN regexp_full_match(coalesce(v.uid, ''), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN v.uid ELSE u.id END AS user_id
  FROM v LEFT JOIN users u ON u.handle = v.handle AND NOT regexp_full_match(coalesce(v.uid, ''), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
SELECT request_id, user_id, title, coalesce(description, '') AS description, NULL::VARCHAR AS video_url,
       received_at AS created_at
FROM a WHERE user_id IN (SELECT id FROM users)
