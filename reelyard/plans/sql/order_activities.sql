-- One buy activity per order this batch executes, timed at its first execute request.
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
SELECT s.id, 'buy' AS verb, 'order' AS object_type, s.id AS object_id, w.user_id AS actor,
       s.executed_at AS created_at, s.mint, s.amount_in, s.amount_out, s.payer
FROM s LEFT JOIN wallet_owners w ON w.owner = s.payer WHERE s.applied
