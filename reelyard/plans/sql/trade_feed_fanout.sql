-- Executed orders of this batch delivered to the followers of the trader.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE route = 'execute'),
q AS (
  SELECT lower(json_extract_string(body, '$.orderId')) AS order_id, min(received_at) AS executed_at FROM r
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.orderId') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(body, '$.orderId'),
                          '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
  GROUP BY 1),
s AS (
  SELECT o.*, q.executed_at, (o.status = 'preview' AND o.payer IS NOT NULL) AS applied
  FROM token_orders o JOIN q ON q.order_id = lower(o.id)
  WHERE o.mint IN (SELECT mint FROM tokens))
,
a AS (SELECT s.*, w.user_id AS actor FROM s JOIN wallet_owners w ON w.owner = s.payer WHERE s.applied),
f AS (
  SELECT DISTINCT follower_id, followee_id FROM follows
  WHERE created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' AND follower_id <> followee_id)
SELECT f.follower_id AS viewer_id, a.id AS order_id, a.actor, u.handle AS actor_handle, a.mint, a.payer,
       t.symbol AS token_symbol, a.amount_in, a.amount_out
FROM a JOIN f ON f.followee_id = a.actor LEFT JOIN users u ON u.id = a.actor LEFT JOIN tokens t ON t.mint = a.mint
