-- Wallet ownership after bind requests: last valid binding per wallet wins.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, received_at, body FROM api_requests WHERE route = 'bind_wallet'),
ok AS (SELECT * FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
f AS (SELECT request_id, received_at, CASE WHEN json_type(body, '$.owner') = 'VARCHAR' THEN json_extract_string(body, '$.owner') END AS owner, CASE WHEN json_type(body, '$.userId') = 'VARCHAR' THEN json_extract_string(body, '$.userId') END AS user_id FROM ok),
v AS (
  SELECT * FROM f WHERE coalesce((length(owner) + length(regexp_replace(owner, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) >= 32, false)
    AND coalesce(regexp_full_match(user_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) AND user_id IN (SELECT id FROM users)),
last AS (
  SELECT owner, arg_max(user_id, (received_at, request_id)) AS user_id, min(received_at) AS first_at
  FROM v GROUP BY owner)
SELECT coalesce(w.owner, l.owner) AS owner, coalesce(l.user_id, w.user_id) AS user_id,
       coalesce(w.created_at, l.first_at) AS created_at
FROM wallet_owners w FULL OUTER JOIN last l ON l.owner = w.owner
