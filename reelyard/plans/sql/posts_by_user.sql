-- Each known user's 25 newest posts up to 2026-07-01 00:00 UTC.
SELECT user_id, rank, id, title, description, created_at FROM (
  SELECT p.*, row_number() OVER (PARTITION BY p.user_id ORDER BY p.created_at DESC, p.id)::INT AS rank
  FROM posts p WHERE p.created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
    AND p.user_id IN (SELECT id FROM users))
WHERE rank <= 25
