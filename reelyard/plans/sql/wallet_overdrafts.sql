-- A running balance per wallet and mint, entries of one instant together.
WITH b AS (
  SELECT owner, mint, created_at, sum(delta) AS delta FROM (SELECT DISTINCT ON (id) * FROM ledger_entries)
  GROUP BY owner, mint, created_at),
r AS (SELECT *, sum(delta) OVER (PARTITION BY owner, mint ORDER BY created_at) AS balance FROM b)
SELECT owner, mint, min(created_at) FILTER (balance < 0) AS first_overdrawn_at,
       min(balance)::DECIMAL(38, 0) AS lowest_balance, arg_min(created_at, (balance, created_at)) AS lowest_at,
       sum(delta)::DECIMAL(38, 0) AS balance
FROM r GROUP BY owner, mint HAVING min(balance) < 0
