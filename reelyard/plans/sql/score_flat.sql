-- Every candidate scored 1 with no counts.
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
