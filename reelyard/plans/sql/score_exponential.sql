-- Windowed weighted engagement with a 12-hour half-life since publication.
WITH c AS (
  SELECT 'post' AS object_type, id AS object_id, user_id AS creator_id, title, created_at FROM posts
  WHERE created_at BETWEEN TIMESTAMPTZ '2026-06-29 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00'
  UNION ALL
  SELECT 'video', id, user_id, title, created_at FROM videos
  WHERE user_id IS NOT NULL AND created_at BETWEEN TIMESTAMPTZ '2026-06-29 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00'),
lk AS (
  SELECT object_type, object_id, user_id, min(created_at) AS t FROM likes
  WHERE created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY ALL),
cm AS (
  SELECT id, min(object_type) AS object_type, min(object_id) AS object_id, min(created_at) AS t FROM comments
  WHERE created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY id),
lc AS (SELECT object_type, object_id, count(*) AS n, max(t) AS last FROM lk WHERE TRUE AND t >= TIMESTAMPTZ '2026-06-29 00:00:00+00' GROUP BY ALL),
cc AS (SELECT object_type, object_id, count(*) AS n, max(t) AS last FROM cm WHERE TRUE AND t >= TIMESTAMPTZ '2026-06-29 00:00:00+00' GROUP BY ALL),
fe AS (
  SELECT follower_id, followee_id, min(created_at) AS t FROM follows
  WHERE follower_id <> followee_id AND created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY ALL),
fc AS (SELECT followee_id, count(*) AS n, max(t) AS last FROM fe WHERE TRUE AND t >= TIMESTAMPTZ '2026-06-29 00:00:00+00' GROUP BY followee_id),
s AS (
  SELECT c.*, coalesce(lc.n, 0) AS l, coalesce(cc.n, 0) AS k, coalesce(fc.n, 0) AS f,
         lc.last AS last_like, cc.last AS last_comment, fc.last AS last_follow,
         (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(c.created_at)) / 3600000000.0 AS age
  FROM c LEFT JOIN lc USING (object_type, object_id) LEFT JOIN cc USING (object_type, object_id)
         LEFT JOIN fc ON fc.followee_id = c.creator_id)
SELECT object_type, object_id, creator_id, title, created_at, NULL::TIMESTAMPTZ AS last_engaged_at,
       l::BIGINT AS likes_count, k::BIGINT AS comments_count, f::BIGINT AS follows_count,
       round((l + 3 * k + 5 * f)::DOUBLE * exp(ln(0.5) * age / 12), 6)::DECIMAL(18, 6) AS score, 48 AS window_hours
FROM s
