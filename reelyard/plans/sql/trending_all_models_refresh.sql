-- The seven models over one 48-hour window, tagged by model.
SELECT 'flat' AS model, object_type, object_id, creator_id, created_at, last_engaged_at, likes_count,
       comments_count, follows_count, score
FROM (
WITH c AS (
  SELECT 'post' AS object_type, id AS object_id, user_id AS creator_id, title, created_at FROM posts
  WHERE created_at BETWEEN TIMESTAMPTZ '2026-06-29 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00'
  UNION ALL
  SELECT 'video', id, user_id, title, created_at FROM videos
  WHERE user_id IS NOT NULL AND created_at BETWEEN TIMESTAMPTZ '2026-06-29 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00')
SELECT object_type, object_id, creator_id, title, created_at, NULL::TIMESTAMPTZ AS last_engaged_at,
       0::BIGINT AS likes_count, 0::BIGINT AS comments_count, 0::BIGINT AS follows_count,
       1::DECIMAL(18, 6) AS score, 48 AS window_hours
FROM c
)
UNION ALL
SELECT 'log_published' AS model, object_type, object_id, creator_id, created_at, last_engaged_at, likes_count,
       comments_count, follows_count, score
FROM (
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
SELECT object_type, object_id, creator_id, title, created_at, greatest(created_at, last_like, last_comment, last_follow) AS last_engaged_at,
       l::BIGINT AS likes_count, k::BIGINT AS comments_count, f::BIGINT AS follows_count,
       round((l + 3 * k + 5 * f + 1)::DOUBLE / greatest(1.0, ln(2 + age)), 6)::DECIMAL(18, 6) AS score, 48 AS window_hours
FROM s
)
UNION ALL
SELECT 'log_engaged' AS model, object_type, object_id, creator_id, created_at, last_engaged_at, likes_count,
       comments_count, follows_count, score
FROM (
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
)
UNION ALL
SELECT 'log_revival' AS model, object_type, object_id, creator_id, created_at, last_engaged_at, likes_count,
       comments_count, follows_count, score
FROM (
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
)
UNION ALL
SELECT 'exponential' AS model, object_type, object_id, creator_id, created_at, last_engaged_at, likes_count,
       comments_count, follows_count, score
FROM (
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
)
UNION ALL
SELECT 'hyperbolic' AS model, object_type, object_id, creator_id, created_at, last_engaged_at, likes_count,
       comments_count, follows_count, score
FROM (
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
       round((l + 2 * k + 3 * f)::DOUBLE / (1 + greatest(age, 0) / 18.0), 6)::DECIMAL(18, 6) AS score, 48 AS window_hours
FROM s
)
UNION ALL
SELECT 'linear' AS model, object_type, object_id, creator_id, created_at, last_engaged_at, likes_count,
       comments_count, follows_count, score
FROM (
WITH c AS (
  SELECT 'post' AS object_type, id AS object_id, user_id AS creator_id, title, created_at FROM posts
  WHERE created_at BETWEEN TIMESTAMPTZ '2026-06-29 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00'
  UNION ALL
  SELECT 'video', id, user_id, title, created_at FROM videos
  WHERE user_id IS NOT NULL AND created_at BETWEEN TIMESTAMPTZ '2026-06-29 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00'),
lk AS (
  SELECT object_type, object_id, user_id, min(created_at) AS t FROM likes
  WHERE created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' AND object_type = 'post' GROUP BY ALL),
cm AS (
  SELECT id, min(object_type) AS object_type, min(object_id) AS object_id, min(created_at) AS t FROM comments
  WHERE created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' AND object_type = 'post' GROUP BY id),
lc AS (SELECT object_type, object_id, count(*) AS n, max(t) AS last FROM lk WHERE TRUE GROUP BY ALL),
cc AS (SELECT object_type, object_id, count(*) AS n, max(t) AS last FROM cm WHERE TRUE GROUP BY ALL),
fe AS (
  SELECT follower_id, followee_id, min(created_at) AS t FROM follows
  WHERE follower_id <> followee_id AND created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY ALL),
fc AS (SELECT followee_id, count(*) AS n, max(t) AS last FROM fe WHERE TRUE GROUP BY followee_id),
s AS (
  SELECT c.*, coalesce(lc.n, 0) AS l, coalesce(cc.n, 0) AS k, coalesce(fc.n, 0) AS f,
         lc.last AS last_like, cc.last AS last_comment, fc.last AS last_follow,
         (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(c.created_at)) / 3600000000.0 AS age
  FROM c LEFT JOIN lc USING (object_type, object_id) LEFT JOIN cc USING (object_type, object_id)
         LEFT JOIN fc ON fc.followee_id = c.creator_id)
SELECT object_type, object_id, creator_id, title, created_at, NULL::TIMESTAMPTZ AS last_engaged_at,
       l::BIGINT AS likes_count, k::BIGINT AS comments_count, f::BIGINT AS follows_count,
       round((2 * l + 3 * k + f)::DOUBLE - age, 6)::DECIMAL(18, 6) AS score, 48 AS window_hours
FROM s
)
