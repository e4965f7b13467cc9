-- Stored ledger plus this batch's legs and faucet credits, summed per wallet and mint.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE route IN ('execute', 'credit')),
q AS (
  SELECT lower(json_extract_string(body, '$.orderId')) AS order_id, min(received_at) AS executed_at FROM r
  WHERE route = 'execute' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.orderId') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(body, '$.orderId'),
                          '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
  GROUP BY 1),
s AS (
  SELECT o.* FROM token_orders o JOIN q ON q.order_id = lower(o.id)
  WHERE o.mint IN (SELECT mint FROM tokens) AND o.status = 'preview' AND o.payer IS NOT NULL),
v AS (
  SELECT json_extract_string(body, '$.owner') AS owner, json_extract_string(body, '$.mint') AS mint,
         json_extract_string(body, '$.amount') AS amount
  FROM r WHERE route = 'credit' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.owner') = 'VARCHAR' AND json_type(body, '$.mint') = 'VARCHAR'
    AND json_type(body, '$.amount') = 'VARCHAR'),
entries AS (
  SELECT owner, mint, delta FROM (SELECT DISTINCT ON (id) * FROM ledger_entries)
  UNION ALL
  SELECT s.payer, coalesce(t.base_token, 'USDC'), 0 - s.amount_in FROM s LEFT JOIN tokens t ON t.mint = s.mint
  UNION ALL
  SELECT payer, mint, amount_out FROM s
  UNION ALL
  SELECT owner, mint, amount::DECIMAL(38, 0) FROM v
  WHERE length(owner) + length(regexp_replace(owner, '[^\x{10000}-\x{10FFFF}]', '', 'g')) >= 32
    AND length(mint) + length(regexp_replace(mint, '[^\x{10000}-\x{10FFFF}]', '', 'g')) >= 3
    AND regexp_full_match(amount, '[0-9]{1,38}') AND mint IN (SELECT mint FROM tokens))
SELECT owner, mint, sum(delta)::DECIMAL(38, 0) AS balance FROM entries GROUP BY owner, mint
