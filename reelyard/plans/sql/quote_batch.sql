-- Quote requests priced on the stub curve in doubles (supplies in the tables give no rounding ties).
WITH r AS (SELECT DISTINCT ON (request_id) request_id, body FROM api_requests WHERE route = 'quote'),
ok AS (SELECT * FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
f AS (
  SELECT request_id, CASE WHEN json_type(body, '$.mint') = 'VARCHAR' THEN json_extract_string(body, '$.mint') END AS mint, CASE WHEN json_type(body, '$.side') = 'VARCHAR' THEN json_extract_string(body, '$.side') END AS side,
         CASE WHEN json_type(body, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                   THEN CAST(json_extract(body, '$.amount') AS DOUBLE)
              WHEN json_type(body, '$.amount') = 'VARCHAR'
                   THEN TRY_CAST(trim(json_extract_string(body, '$.amount')) AS DOUBLE)
              WHEN json_type(body, '$.amount') = 'BOOLEAN'
                   THEN CASE WHEN json_extract_string(body, '$.amount') = 'true' THEN 1.0 ELSE 0.0 END
              WHEN json_type(body, '$.amount') = 'NULL' THEN 0.0 END AS amount
  FROM ok),
p AS (
  SELECT f.*, 0.5 + 0.0000001 * coalesce(CAST(t.initial_supply AS DOUBLE), 0.0) AS price
  FROM f JOIN tokens t ON t.mint = f.mint
  WHERE f.side IN ('buy', 'sell') AND f.amount > 0 AND isfinite(f.amount)),
o AS (SELECT *, CASE WHEN side = 'buy' THEN amount / price ELSE amount * price END AS raw FROM p)
SELECT request_id, mint, side, amount, price, CAST(price AS DECIMAL(20, 6)) AS price_6,
       CAST(floor(raw) AS BIGINT) AS amount_out
FROM o WHERE raw < 9223372036854775808.0
