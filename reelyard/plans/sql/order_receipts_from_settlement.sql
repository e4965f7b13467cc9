-- Receipts from the tables settled (order_id, status) and balances (owner, mint, balance).
SELECT s.order_id, s.status, o.mint, t.symbol, o.side, o.amount_in, o.amount_out, o.price, o.payer, o.created_at,
       (SELECT u.handle FROM wallet_owners w JOIN users u ON u.id = w.user_id WHERE w.owner = o.payer) AS trader_handle,
       coalesce(t.base_token, 'USDC') AS base_mint,
       (SELECT balance FROM balances b WHERE b.owner = o.payer AND b.mint = coalesce(t.base_token, 'USDC')) AS base_balance,
       (SELECT balance FROM balances b WHERE b.owner = o.payer AND b.mint = o.mint) AS token_balance
FROM settled s JOIN token_orders o ON o.id = s.order_id JOIN tokens t ON t.mint = o.mint
