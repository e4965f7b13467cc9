-- What each order's legs add up to and what they should, wherever the two differ.
WITH o AS (SELECT DISTINCT * FROM token_orders),
booked AS (
  SELECT order_id, owner, mint, sum(delta) AS amount FROM (SELECT DISTINCT ON (id) * FROM ledger_entries)
  WHERE reason = 'order-exec' AND order_id IN (SELECT id FROM o) GROUP BY ALL),
legs AS (
  SELECT o.id AS order_id, payer AS owner, coalesce(t.base_token, 'USDC') AS mint, 0 - amount_in AS delta
  FROM o LEFT JOIN tokens t USING (mint) WHERE status = 'executed' AND payer IS NOT NULL
  UNION ALL
  SELECT id, payer, mint, amount_out FROM o WHERE status = 'executed' AND payer IS NOT NULL),
due AS (SELECT order_id, owner, mint, sum(delta) AS amount FROM legs GROUP BY ALL),
both_sums AS (
  SELECT order_id, owner, mint, coalesce(b.amount, 0)::DECIMAL(38, 0) AS booked, coalesce(d.amount, 0)::DECIMAL(38, 0) AS due
  FROM booked b FULL JOIN due d USING (order_id, owner, mint))
SELECT *, (due - booked)::DECIMAL(38, 0) AS delta FROM both_sums WHERE booked <> due
