-- Preview orders from valid order requests on known mints (the generated id is left out).
WITH r AS (SELECT DISTINCT ON (request_id) request_id, received_at, body FROM api_requests WHERE route = 'order'),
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
  FROM f),
v AS (
  SELECT r.request_id, r.received_at, g.mint, g.side, g.amount::DECIMAL(38, 0) AS amount_in, g.payer
  FROM r JOIN g USING (request_id) WHERE len(g.reasons) = 0),
p AS (
  SELECT v.*, t.symbol, 0.5 + 0.0000001 * coalesce(CAST(t.initial_supply AS DOUBLE), 0.0) AS price
  FROM v JOIN tokens t ON t.mint = v.mint WHERE v.amount_in <> 0),
o AS (
  SELECT *, CASE WHEN side = 'buy' THEN CAST(amount_in AS DOUBLE) / price ELSE CAST(amount_in AS DOUBLE) * price END
         AS raw
  FROM p)
SELECT request_id, mint, symbol, side, amount_in, CAST(floor(raw) AS DECIMAL(38, 0)) AS amount_out,
       CAST(price AS DECIMAL(20, 6)) AS price, payer, 'preview' AS status, received_at AS created_at
FROM o WHERE raw < 9223372036854775808.0
