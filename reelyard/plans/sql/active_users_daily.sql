-- Active users per day, comparing every day with every active day of the period before it.
WITH rows_of AS (
  SELECT follower_id AS user_id, created_at FROM follows
  UNION ALL SELECT user_id, created_at FROM posts UNION ALL SELECT user_id, created_at FROM videos
  UNION ALL SELECT user_id, created_at FROM likes UNION ALL SELECT user_id, created_at FROM comments
  UNION ALL SELECT w.user_id, o.created_at FROM token_orders o JOIN wallet_owners w ON w.owner = o.payer
  WHERE o.status = 'executed'),
a AS (
  SELECT DISTINCT user_id, (created_at AT TIME ZONE 'UTC')::DATE AS day FROM rows_of
  WHERE created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' AND user_id IN (SELECT id FROM users)),
firsts AS (SELECT user_id, min(day) AS day FROM a GROUP BY 1)
SELECT d.day, count(DISTINCT a.user_id) FILTER (a.day = d.day) AS daily_users,
       count(DISTINCT a.user_id) FILTER (a.day > d.day - 7) AS weekly_users, count(DISTINCT a.user_id) AS monthly_users,
       (SELECT count(*) FROM firsts f WHERE f.day = d.day) AS new_users
FROM (SELECT DISTINCT day FROM a) d JOIN a ON a.day <= d.day AND a.day > d.day - 30
GROUP BY d.day
