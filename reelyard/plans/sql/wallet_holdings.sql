-- Balances of bound wallets with their user.
WITH e AS (SELECT DISTINCT ON (id) * FROM ledger_entries),
b AS (SELECT owner, mint, sum(delta)::DECIMAL(38, 0) AS balance FROM e GROUP BY owner, mint)
SELECT b.owner, w.user_id, b.mint, b.balance FROM b JOIN wallet_owners w ON w.owner = b.owner
ORDER BY b.owner, b.mint
