-- Daily growth of every account: each count as its own list of (user_id, day), joined by a running total.
WITH item AS (
  SELECT DISTINCT 'post' AS object_type, id AS object_id, user_id FROM posts WHERE created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
  UNION SELECT 'video', id, user_id FROM videos WHERE created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
seen AS (
  SELECT followee_id AS user_id, min(created_at) AS seen_at, 'f' AS what FROM follows
  WHERE follower_id <> followee_id GROUP BY follower_id, followee_id
  UNION ALL
  SELECT i.user_id, l.seen_at, 'l' FROM item i JOIN (
    SELECT object_type, object_id, min(created_at) AS seen_at FROM likes GROUP BY object_type, object_id, user_id) l
    USING (object_type, object_id)
  UNION ALL
  SELECT i.user_id, c.seen_at, 'c' FROM item i JOIN (
    SELECT object_type, object_id, min(created_at) AS seen_at FROM comments GROUP BY object_type, object_id, id) c
    USING (object_type, object_id)
  UNION ALL
  SELECT c.user_id, o.created_at, 'o' FROM token_orders o
  JOIN (SELECT DISTINCT mint, user_id FROM tokens t JOIN creators k ON k.id = t.creator_id) c USING (mint)
  WHERE o.status = 'executed'),
days AS (
  SELECT user_id, (seen_at AT TIME ZONE 'UTC')::DATE AS day, count(*) FILTER (what = 'f') AS new_followers,
         count(*) FILTER (what = 'l') AS new_likes, count(*) FILTER (what = 'c') AS new_comments,
         count(*) FILTER (what = 'o') AS token_orders
  FROM seen WHERE seen_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' AND user_id IN (SELECT id FROM users) GROUP BY 1, 2)
SELECT *, (SELECT sum(p.new_followers) FROM days p WHERE p.user_id = d.user_id AND p.day <= d.day)::BIGINT AS followers_total
FROM days d
