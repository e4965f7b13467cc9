-- Follow graph after follow and unfollow requests applied in request order.
WITH r AS (
  SELECT DISTINCT ON (request_id) request_id, received_at, route, body FROM api_requests
  WHERE route IN ('follow', 'unfollow')),
ok AS (SELECT * FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
f AS (SELECT request_id, received_at, route, CASE WHEN json_type(body, '$.follower') = 'VARCHAR' THEN json_extract_string(body, '$.follower') END AS a,
             CASE WHEN json_type(body, '$.followee') = 'VARCHAR' THEN json_extract_string(body, '$.followee') END AS b FROM ok),
req AS (
  SELECT * FROM f
  WHERE regexp_full_match(coalesce(a, ''), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
    AND regexp_full_match(coalesce(b, ''), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')),
st AS (SELECT follower_id AS a, followee_id AS b, min(created_at) AS t FROM follows
       GROUP BY 1, 2),
ev AS (
  SELECT a, b, received_at, request_id, route FROM req WHERE route = 'follow' AND a <> b AND a IN (SELECT id FROM users) AND b IN (SELECT id FROM users)
  UNION ALL
  SELECT a, b, received_at, request_id, route FROM req WHERE route = 'unfollow'),
lr AS (
  SELECT a, b, max((received_at, request_id)) AS last_remove FROM ev WHERE route = 'unfollow'
  GROUP BY a, b),
fa AS (
  SELECT ev.a, ev.b, min(ev.received_at) AS added_at FROM ev LEFT JOIN lr USING (a, b)
  WHERE ev.route = 'follow' AND (lr.last_remove IS NULL OR (ev.received_at, ev.request_id) > lr.last_remove)
  GROUP BY ev.a, ev.b),
keys AS (SELECT a, b FROM st UNION SELECT a, b FROM lr UNION SELECT a, b FROM fa)
SELECT k.a AS follower_id, k.b AS followee_id,
       CASE WHEN lr.last_remove IS NULL AND st.t IS NOT NULL THEN st.t ELSE fa.added_at END AS created_at
FROM keys k LEFT JOIN st USING (a, b) LEFT JOIN lr USING (a, b) LEFT JOIN fa USING (a, b)
WHERE CASE WHEN lr.last_remove IS NULL AND st.t IS NOT NULL THEN st.t ELSE fa.added_at END IS NOT NULL
