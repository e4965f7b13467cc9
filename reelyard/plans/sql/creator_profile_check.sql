-- Profile rules by text length, where characters beyond the basic plane count two.
WITH c AS (
  SELECT id, u.* FROM creators, LATERAL (SELECT
    length(wallet) + length(regexp_replace(wallet, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS wallet_n,
    length(handle) + length(regexp_replace(handle, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS handle_n,
    length(display_name) + length(regexp_replace(display_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS name_n,
    length(bio) + length(regexp_replace(bio, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS bio_n) u),
r AS (
  SELECT id, list_filter([
    CASE WHEN bio_n > 280 THEN 'bio' END,
    CASE WHEN coalesce(name_n, 0) NOT BETWEEN 1 AND 60 THEN 'display_name' END,
    CASE WHEN coalesce(handle_n, 0) NOT BETWEEN 3 AND 20 THEN 'handle' END,
    CASE WHEN coalesce(wallet_n, 0) NOT BETWEEN 32 AND 44 THEN 'wallet' END], lambda x: x IS NOT NULL) AS reasons
  FROM c)
SELECT id, len(reasons) = 0 AS accepted, reasons FROM r
