-- One publish activity per post and one buy activity per executed order, actors through wallet bindings.
SELECT id, created_at, user_id AS actor, 'publish' AS verb, 'post' AS object_type, id AS object_id, title,
       NULL::VARCHAR AS mint, NULL::VARCHAR AS payer, NULL::DECIMAL(38, 0) AS amount_in,
       NULL::DECIMAL(38, 0) AS amount_out
FROM posts
UNION ALL
SELECT o.id, o.created_at, w.user_id, 'buy', 'order', o.id, NULL, o.mint, o.payer, o.amount_in, o.amount_out
FROM token_orders o LEFT JOIN wallet_owners w ON w.owner = o.payer
WHERE o.status = 'executed'
