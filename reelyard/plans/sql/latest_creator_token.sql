-- The newest token that is not the base currency; a missing creation time sorts as newest.
SELECT mint, symbol, created_at FROM tokens
WHERE symbol IS NOT NULL AND symbol <> 'USDC'
ORDER BY created_at DESC NULLS FIRST, mint LIMIT 1
