-- Lifetime counts; a video enters the window by the greater of creation and its latest engagement.
WITH lk AS (
  SELECT object_type, object_id, user_id, min(created_at) AS t FROM likes
  WHERE created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY ALL),
cm AS (
  SELECT id, min(object_type) AS object_type, min(object_id) AS object_id, min(created_at) AS t FROM comments
  WHERE created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY id),
lc AS (SELECT object_type, object_id, count(*) AS n, max(t) AS last FROM lk GROUP BY ALL),
cc AS (SELECT object_type, object_id, count(*) AS n, max(t) AS last FROM cm GROUP BY ALL),
vb AS (
  SELECT v.id, v.user_id, v.title, v.created_at,
         greatest(v.created_at, v.last_engaged_at, lc.last, cc.last) AS eng
  FROM videos v LEFT JOIN lc ON lc.object_type = 'video' AND lc.object_id = v.id
                LEFT JOIN cc ON cc.object_type = 'video' AND cc.object_id = v.id
  WHERE v.user_id IS NOT NULL AND v.created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
c AS (
  SELECT 'post' AS object_type, id AS object_id, user_id AS creator_id, title, created_at, created_at AS eng FROM posts
  WHERE created_at BETWEEN TIMESTAMPTZ '2026-06-29 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00'
  UNION ALL
  SELECT 'video', id, user_id, title, created_at, eng FROM vb WHERE eng BETWEEN TIMESTAMPTZ '2026-06-29 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00'),
s AS (
  SELECT c.*, coalesce(lc.n, 0) AS l, coalesce(cc.n, 0) AS k
  FROM c LEFT JOIN lc USING (object_type, object_id) LEFT JOIN cc USING (object_type, object_id))
SELECT object_type, object_id, creator_id, title, created_at, eng AS last_engaged_at,
       l::BIGINT AS likes_count, k::BIGINT AS comments_count, 0::BIGINT AS follows_count,
       round((l + 3 * k + 1)::DOUBLE / greatest(1.0, ln(2 + (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(eng)) / 3600000000.0)), 6)
         ::DECIMAL(18, 6) AS score,
       48 AS window_hours
FROM s
