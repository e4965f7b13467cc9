-- Each video's stored last engagement moved up to its latest like or comment up to 2026-07-01 00:00 UTC.
WITH ev AS (
  SELECT object_id, min(created_at) AS t FROM likes
  WHERE object_type = 'video' AND created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY object_id, user_id
  UNION ALL
  SELECT min(object_id), min(created_at) FROM comments
  WHERE object_type = 'video' AND created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY id),
m AS (SELECT object_id, max(t) AS t FROM ev GROUP BY object_id)
SELECT v.id, CASE WHEN v.last_engaged_at IS NULL THEN m.t WHEN m.t IS NULL THEN v.last_engaged_at
                  ELSE greatest(v.last_engaged_at, m.t) END AS last_engaged_at
FROM videos v LEFT JOIN m ON m.object_id = v.id
