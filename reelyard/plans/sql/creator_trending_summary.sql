-- Per creator with items in the 48-hour window: items, lifetime likes and comments, followers, best score.
WITH r AS (
WITH c AS (
  SELECT 'post' AS object_type, id AS object_id, user_id AS creator_id, title, created_at FROM posts
  WHERE created_at BETWEEN TIMESTAMPTZ '2026-06-29 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00'
  UNION ALL
  SELECT 'video', id, user_id, title, created_at FROM videos
  WHERE user_id IS NOT NULL
    AND created_at BETWEEN TIMESTAMPTZ '2026-06-29 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00'),
lk AS (
  SELECT object_type, object_id, user_id, min(created_at) AS t FROM likes
  WHERE created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY ALL),
cm AS (
  SELECT id, min(object_type) AS object_type, min(object_id) AS object_id, min(created_at) AS t FROM comments
  WHERE created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY id),
lc AS (SELECT object_type, object_id, count(*) AS n, max(t) AS last FROM lk GROUP BY ALL),
cc AS (SELECT object_type, object_id, count(*) AS n, max(t) AS last FROM cm GROUP BY ALL),
s AS (
  SELECT c.*, coalesce(lc.n, 0) AS l, coalesce(cc.n, 0) AS k, coalesce(lc.last, cc.last, c.created_at) AS eng
  FROM c LEFT JOIN lc USING (object_type, object_id) LEFT JOIN cc USING (object_type, object_id))
SELECT object_type, object_id, creator_id, title, created_at, NULL::TIMESTAMPTZ AS last_engaged_at,
       l::BIGINT AS likes_count, k::BIGINT AS comments_count, 0::BIGINT AS follows_count,
       round((l + 3 * k + 1)::DOUBLE / greatest(1.0, ln(2 + (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00')
             - epoch_us(eng)) / 3600000000.0)), 6)::DECIMAL(18, 6) AS score,
       48 AS window_hours
FROM s
),
fe AS (
  SELECT follower_id, followee_id, min(created_at) AS t FROM follows
  WHERE follower_id <> followee_id AND created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY ALL),
fc AS (
  SELECT followee_id, count(*) AS n, count(*) FILTER (WHERE t >= TIMESTAMPTZ '2026-06-29 00:00:00+00') AS w
  FROM fe GROUP BY followee_id),
c AS (
  SELECT creator_id, count(*) AS items, sum(likes_count) AS likes, sum(comments_count) AS comments,
         max(score) AS top_score
  FROM r GROUP BY creator_id)
SELECT c.creator_id, u.handle AS creator_handle, c.items::BIGINT AS items, c.likes::BIGINT AS likes,
       c.comments::BIGINT AS comments, coalesce(fc.n, 0)::BIGINT AS followers,
       coalesce(fc.w, 0)::BIGINT AS new_followers, c.top_score
FROM c LEFT JOIN users u ON u.id = c.creator_id LEFT JOIN fc ON fc.followee_id = c.creator_id
