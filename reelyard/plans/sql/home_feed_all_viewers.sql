-- Brute force: every follow edge against every activity of the followee, newest 25 per viewer.
WITH a AS (
  SELECT id, created_at, user_id AS actor, 'publish' AS verb, 'post' AS object_type, id AS object_id,
         NULL::VARCHAR AS mint, NULL::VARCHAR AS payer FROM posts
  UNION ALL
  SELECT o.id, o.created_at, w.user_id, 'buy', 'order', o.id, o.mint, o.payer
  FROM token_orders o LEFT JOIN wallet_owners w ON w.owner = o.payer WHERE o.status = 'executed'),
f AS (
  SELECT DISTINCT follower_id, followee_id FROM follows
  WHERE created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' AND follower_id <> followee_id),
x AS (
  SELECT f.follower_id AS viewer_id, a.* FROM f JOIN a ON a.actor = f.followee_id
  WHERE a.created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00')
SELECT r.viewer_id, r.rank, r.id, r.verb, r.object_type, r.object_id, r.created_at, r.actor, r.mint, r.payer,
       u.handle AS actor_handle, t.symbol AS token_symbol
FROM (SELECT *, row_number() OVER (PARTITION BY viewer_id ORDER BY created_at DESC, id)::INT AS rank FROM x) r
LEFT JOIN users u ON u.id = r.actor LEFT JOIN tokens t ON t.mint = r.mint
WHERE r.rank <= 25
