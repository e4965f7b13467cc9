-- Valid credit requests on existing mints as faucet entries (the generated id column is left out).
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE route = 'credit'),
v AS (
  SELECT request_id, received_at, json_extract_string(body, '$.owner') AS owner,
         json_extract_string(body, '$.mint') AS mint, json_extract_string(body, '$.amount') AS amount
  FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.owner') = 'VARCHAR' AND json_type(body, '$.mint') = 'VARCHAR'
    AND json_type(body, '$.amount') = 'VARCHAR')
SELECT request_id, owner, mint, amount::DECIMAL(38, 0) AS delta, 'faucet' AS reason, NULL::VARCHAR AS order_id,
       received_at AS created_at
FROM v
WHERE length(owner) + length(regexp_replace(owner, '[^\x{10000}-\x{10FFFF}]', '', 'g')) >= 32
  AND length(mint) + length(regexp_replace(mint, '[^\x{10000}-\x{10FFFF}]', '', 'g')) >= 3
  AND regexp_full_match(amount, '[0-9]{1,38}')
  AND mint IN (SELECT mint FROM tokens)
