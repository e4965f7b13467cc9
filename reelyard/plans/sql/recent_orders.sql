-- The five newest orders of any status.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY created_at DESC, id)::INT AS rank, id, mint, side, amount_in, amount_out, price,
         payer, status, created_at FROM token_orders)
WHERE rank <= 5
