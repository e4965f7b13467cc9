-- Two legs per order this batch executes, both for the payer.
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
SELECT s.id AS order_id, 'base' AS leg, s.payer AS owner, coalesce(t.base_token, 'USDC') AS mint,
       (0 - s.amount_in)::DECIMAL(38, 0) AS delta, 'order-exec' AS reason, s.executed_at AS created_at
FROM s LEFT JOIN tokens t ON t.mint = s.mint WHERE s.applied
UNION ALL
SELECT s.id, 'token', s.payer, s.mint, s.amount_out::DECIMAL(38, 0), 'order-exec', s.executed_at
FROM s WHERE s.applied
