-- Posts and owned videos created in the 48 hours up to 2026-07-01 00:00 UTC, both ends inclusive.
SELECT 'post' AS object_type, id AS object_id, user_id AS creator_id, title, created_at FROM posts
WHERE created_at BETWEEN TIMESTAMPTZ '2026-06-29 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00'
UNION ALL
SELECT 'video', id, user_id, title, created_at FROM videos
WHERE user_id IS NOT NULL
  AND created_at BETWEEN TIMESTAMPTZ '2026-06-29 00:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00'
