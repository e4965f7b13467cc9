-- Lifetime like and comment counts per object up to 2026-07-01 00:00 UTC.
WITH lk AS (
  SELECT object_type, object_id, user_id, min(created_at) AS t FROM likes
  WHERE created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY ALL),
cm AS (
  SELECT id, min(object_type) AS object_type, min(object_id) AS object_id, min(created_at) AS t FROM comments
  WHERE created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY id),
lc AS (SELECT object_type, object_id, count(*) AS n, max(t) AS last FROM lk GROUP BY ALL),
cc AS (SELECT object_type, object_id, count(*) AS n, max(t) AS last FROM cm GROUP BY ALL)
SELECT object_type, object_id, coalesce(lc.n, 0)::BIGINT AS likes_count, lc.last AS last_like_at,
       coalesce(cc.n, 0)::BIGINT AS comments_count, cc.last AS last_comment_at
FROM lc FULL OUTER JOIN cc USING (object_type, object_id)
