-- Each follower's 50 newest follows of known users.
WITH e AS (
  SELECT follower_id, followee_id, min(created_at) AS t FROM follows
  WHERE follower_id <> followee_id AND created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY ALL)
SELECT follower_id, rank, user_id, handle, display_name, followed_at FROM (
  SELECT e.follower_id, u.id AS user_id, u.handle, u.display_name, e.t AS followed_at,
         row_number() OVER (PARTITION BY e.follower_id ORDER BY e.t DESC, u.id)::INT AS rank
  FROM e JOIN users u ON u.id = e.followee_id)
WHERE rank <= 50
