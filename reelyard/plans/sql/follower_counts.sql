-- Lifetime follower counts per followee up to 2026-07-01 00:00 UTC.
WITH e AS (
  SELECT follower_id, followee_id, min(created_at) AS t FROM follows
  WHERE follower_id <> followee_id AND created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY ALL)
SELECT followee_id, count(*)::BIGINT AS follows_count, max(t) AS last_follow_at FROM e GROUP BY followee_id
