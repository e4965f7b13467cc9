-- Order-build requests with every broken rule, and typed fields when accepted.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, body FROM api_requests WHERE route = 'order'),
ok AS (SELECT request_id, body FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
f AS (
  SELECT request_id, CASE WHEN json_type(body, '$.mint') = 'VARCHAR' THEN json_extract_string(body, '$.mint') END AS mint, CASE WHEN json_type(body, '$.side') = 'VARCHAR' THEN json_extract_string(body, '$.side') END AS side,
         CASE WHEN json_type(body, '$.amountIn') = 'VARCHAR' THEN json_extract_string(body, '$.amountIn') END AS amount, CASE WHEN json_type(body, '$.payer') = 'VARCHAR' THEN json_extract_string(body, '$.payer') END AS payer
  FROM ok),
g AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN NOT coalesce(regexp_full_match(amount, '[0-9]{1,38}'), false) THEN 'amount_in' END,
    CASE WHEN NOT coalesce((length(mint) + length(regexp_replace(mint, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) >= 8, false) THEN 'mint' END,
    CASE WHEN NOT coalesce((length(payer) + length(regexp_replace(payer, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) >= 32, false) THEN 'payer' END,
    CASE WHEN NOT coalesce(side IN ('buy', 'sell'), false) THEN 'side' END], lambda x: x IS NOT NULL)) AS reasons
  FROM f)
SELECT r.request_id, coalesce(len(g.reasons) = 0, false) AS accepted, coalesce(g.reasons, ['json']) AS reasons,
       CASE WHEN len(g.reasons) = 0 THEN g.mint END AS mint, CASE WHEN len(g.reasons) = 0 THEN g.side END AS side,
       CASE WHEN len(g.reasons) = 0 THEN g.amount::DECIMAL(38, 0) END AS amount_in,
       CASE WHEN len(g.reasons) = 0 THEN g.payer END AS payer
FROM r LEFT JOIN g USING (request_id)
