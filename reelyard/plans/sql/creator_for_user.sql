-- The newest creator row of every user.
SELECT user_id, id, handle, wallet, token_mint, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id) AS n
  FROM creators WHERE user_id IS NOT NULL)
WHERE n = 1
