-- Every path of two follows, counted per pair of ends.
WITH f AS (
  SELECT DISTINCT follower_id AS a, followee_id AS b FROM follows
  WHERE follower_id <> followee_id AND created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
c AS (
  SELECT x.a AS viewer_id, y.b AS user_id, count(*) AS shared_count FROM f x JOIN f y ON y.a = x.b
  WHERE x.a <> y.b AND x.a IN (SELECT id FROM users) GROUP BY ALL)
SELECT viewer_id, row_number() OVER (PARTITION BY viewer_id ORDER BY shared_count DESC, user_id)::INT AS rank, user_id,
       handle, shared_count
FROM c JOIN users u ON u.id = c.user_id WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.a = c.viewer_id AND f.b = c.user_id)
QUALIFY rank <= 10
