-- Tokens with their creator's handle; tokens of unknown creators are left out.
SELECT t.mint, t.creator_id, t.symbol, t.decimals, t.initial_supply, t.curve, t.base_token, t.created_at, c.handle
FROM tokens t JOIN creators c ON c.id = t.creator_id
