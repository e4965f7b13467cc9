-- Each login against the whole history of its viewer before it.
WITH r AS (
  SELECT DISTINCT ON (request_id) request_id, received_at AS login_at, json_extract_string(body, '$.handle') AS handle
  FROM api_requests WHERE route = 'ensure_user' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.handle') = 'VARCHAR'),
l AS (
  SELECT request_id, login_at, min(u.id) AS viewer_id FROM r JOIN users u ON u.handle = r.handle
  WHERE length(r.handle) + length(regexp_replace(r.handle, '[^\x{10000}-\x{10FFFF}]', '', 'g')) BETWEEN 2 AND 32
  GROUP BY request_id, login_at),
f AS (SELECT follower_id, followee_id, min(created_at) AS t FROM follows WHERE follower_id <> followee_id GROUP BY ALL),
acts AS (
  SELECT id, user_id AS actor, created_at AS t FROM posts
  UNION ALL
  SELECT o.id, w.user_id, o.created_at FROM token_orders o JOIN wallet_owners w ON w.owner = o.payer
  WHERE o.status = 'executed'),
x AS (
  SELECT 'feed' AS section, 25 AS most, request_id, viewer_id, acts.id AS item_id, acts.t AS item_at
  FROM l JOIN f ON f.follower_id = l.viewer_id AND f.t <= l.login_at JOIN acts ON acts.actor = f.followee_id AND acts.t <= l.login_at
  UNION ALL
  SELECT 'posts', 25, request_id, viewer_id, p.id, p.created_at FROM l JOIN posts p ON p.user_id = viewer_id AND p.created_at <= login_at
  UNION ALL
  SELECT 'videos', 10, request_id, viewer_id, v.id, v.created_at FROM l JOIN videos v ON v.user_id = viewer_id AND v.created_at <= login_at
  UNION ALL
  SELECT 'following', 50, request_id, viewer_id, followee_id, t FROM l JOIN f ON f.follower_id = viewer_id AND t <= login_at
  WHERE followee_id IN (SELECT id FROM users))
SELECT request_id, section, row_number() OVER (PARTITION BY request_id, section ORDER BY item_at DESC, item_id)::INT AS rank,
       viewer_id, item_id, item_at
FROM x QUALIFY rank <= most
