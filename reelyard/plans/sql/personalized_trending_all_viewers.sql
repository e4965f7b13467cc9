-- Brute force: every viewer against every item, boosted for followed creators.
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
items AS (SELECT r.*, u.handle AS creator_handle FROM r JOIN users u ON u.id = r.creator_id),
fol AS (
  SELECT DISTINCT follower_id, followee_id FROM follows
  WHERE created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' AND follower_id <> followee_id),
v AS (SELECT DISTINCT id AS viewer_id FROM users),
x AS (
  SELECT v.viewer_id, i.*, i.score AS base_score,
         CASE WHEN f.follower_id IS NOT NULL THEN round(i.score * 1.10, 8) ELSE i.score END::DECIMAL(22, 8) AS boosted
  FROM v CROSS JOIN items i
  LEFT JOIN fol f ON f.follower_id = v.viewer_id AND f.followee_id = i.creator_id)
SELECT * FROM (
  SELECT viewer_id,
         row_number() OVER (PARTITION BY viewer_id ORDER BY boosted DESC, created_at DESC, object_type, object_id)::INT
           AS rank,
         object_type, object_id, creator_id, creator_handle, base_score, boosted AS score
  FROM x)
WHERE rank <= 10
