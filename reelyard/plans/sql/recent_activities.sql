-- The ten newest activities site-wide.
WITH a AS (
  SELECT id, created_at, user_id AS actor, 'publish' AS verb, 'post' AS object_type, id AS object_id,
         NULL::VARCHAR AS mint, NULL::VARCHAR AS payer FROM posts
  UNION ALL
  SELECT o.id, o.created_at, w.user_id, 'buy', 'order', o.id, o.mint, o.payer
  FROM token_orders o LEFT JOIN wallet_owners w ON w.owner = o.payer WHERE o.status = 'executed')
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY created_at DESC, id)::INT AS rank, id, verb, actor, object_type, object_id,
         created_at, mint, payer FROM a)
WHERE rank <= 10
