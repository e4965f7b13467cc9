-- One row per NULL cell filled with its schema default.
SELECT 'tokens' AS table_name, mint AS row_key, 'symbol' AS column_name, 'TKN' AS new_value FROM tokens WHERE symbol IS NULL
UNION ALL SELECT 'tokens', mint, 'decimals', '9' FROM tokens WHERE decimals IS NULL
UNION ALL SELECT 'tokens', mint, 'initial_supply', '0' FROM tokens WHERE initial_supply IS NULL
UNION ALL SELECT 'tokens', mint, 'created_at', '2026-07-01 00:00:00.000000' FROM tokens WHERE created_at IS NULL
UNION ALL SELECT 'token_orders', id, 'payer', '' FROM token_orders WHERE payer IS NULL
UNION ALL SELECT 'videos', id, 'last_engaged_at', strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')
FROM videos WHERE last_engaged_at IS NULL
