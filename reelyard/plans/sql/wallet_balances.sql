-- Exact balance per wallet and mint from the ledger, copies of an entry counted once.
WITH e AS (SELECT DISTINCT ON (id) * FROM ledger_entries)
SELECT owner, mint, sum(delta)::DECIMAL(38, 0) AS balance FROM e GROUP BY owner, mint
