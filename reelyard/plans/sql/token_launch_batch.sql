-- Tokens launched by valid launch requests: creator found by handle ignoring case, mint derived, no collisions.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, received_at, body FROM api_requests WHERE route = 'launch'),
ok AS (SELECT * FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
f AS (
  SELECT request_id, received_at, CASE WHEN json_type(body, '$.wallet') = 'VARCHAR' THEN json_extract_string(body, '$.wallet') END AS wallet, CASE WHEN json_type(body, '$.handle') = 'VARCHAR' THEN json_extract_string(body, '$.handle') END AS handle, CASE WHEN json_type(body, '$.symbol') = 'VARCHAR' THEN json_extract_string(body, '$.symbol') END AS symbol,
         CASE WHEN json_type(body, '$.initialSupply') = 'VARCHAR' THEN json_extract_string(body, '$.initialSupply') END AS supply, json_type(body, '$.decimals') AS dt,
         TRY_CAST(json_extract(body, '$.decimals') AS DOUBLE) AS dv
  FROM ok),
v AS (
  SELECT * FROM f
  WHERE coalesce((length(wallet) + length(regexp_replace(wallet, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 32 AND 44, false) AND coalesce((length(symbol) + length(regexp_replace(symbol, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 1 AND 10, false)
    AND coalesce((length(handle) + length(regexp_replace(handle, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 20, false) AND coalesce(regexp_full_match(supply, '[0-9]{1,38}'), false)
    AND (dt IS NULL OR (dt IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND dv = floor(dv) AND dv BETWEEN 0 AND 9))),
c AS (SELECT lower(handle) AS k, arg_min(id, (created_at, id)) AS creator_id FROM creators GROUP BY 1),
m AS (
  SELECT v.*, c.creator_id,
         'M' || substr(replace(replace(replace(to_base64(encode(v.handle || ':' || CAST(epoch_ms(v.received_at) AS VARCHAR))),
                                               '+', '-'), '/', '_'), '=', ''), 1, 31) AS mint
  FROM v LEFT JOIN c ON c.k = lower(v.handle)),
e AS (
  SELECT *, row_number() OVER (PARTITION BY mint ORDER BY received_at, request_id) AS n FROM m
  WHERE creator_id IS NOT NULL AND mint NOT IN (SELECT mint FROM tokens))
SELECT request_id, mint, creator_id, symbol, coalesce(dv, 9)::INT AS decimals, supply::DECIMAL(38, 0) AS initial_supply,
       'linear-stub' AS curve, 'USDC' AS base_token, received_at AS created_at
FROM e WHERE n = 1
