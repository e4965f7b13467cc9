-- Missing legs of executed orders, legs of orders not executed, and legs of unknown orders.
WITH e AS (SELECT DISTINCT ON (id) * FROM ledger_entries),
legs AS (SELECT * FROM e WHERE reason = 'order-exec' AND order_id IS NOT NULL),
n AS (SELECT order_id, count(*) AS n FROM legs GROUP BY order_id),
x AS (
  SELECT o.id, o.payer, o.mint, o.amount_in, o.amount_out, coalesce(t.base_token, 'USDC') AS base
  FROM token_orders o LEFT JOIN tokens t ON t.mint = o.mint WHERE o.status = 'executed'),
p AS (
  SELECT id AS order_id, 'missing_base_leg' AS problem FROM x
  WHERE NOT EXISTS (SELECT 1 FROM legs l WHERE l.order_id = x.id AND l.owner = x.payer AND l.mint = x.base
                    AND l.delta = 0 - x.amount_in)
  UNION ALL
  SELECT id, 'missing_token_leg' FROM x
  WHERE NOT EXISTS (SELECT 1 FROM legs l WHERE l.order_id = x.id AND l.owner = x.payer AND l.mint = x.mint
                    AND l.delta = x.amount_out)
  UNION ALL
  SELECT n.order_id, 'not_executed' FROM n JOIN token_orders o ON o.id = n.order_id WHERE o.status <> 'executed'
  UNION ALL
  SELECT order_id, 'unknown_order' FROM n WHERE order_id NOT IN (SELECT id FROM token_orders))
SELECT p.order_id, p.problem, coalesce(n.n, 0)::BIGINT AS n_entries FROM p LEFT JOIN n USING (order_id)
