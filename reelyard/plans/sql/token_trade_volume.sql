-- Market summary per mint over executed orders.
SELECT o.mint, t.symbol, count(*)::BIGINT AS executed_orders,
       count(*) FILTER (WHERE o.side = 'buy')::BIGINT AS buy_orders,
       count(*) FILTER (WHERE o.side = 'sell')::BIGINT AS sell_orders,
       sum(o.amount_in)::DECIMAL(38, 0) AS amount_in_total, sum(o.amount_out)::DECIMAL(38, 0) AS amount_out_total,
       count(DISTINCT o.payer)::BIGINT AS payers, min(o.created_at) AS first_trade_at, max(o.created_at) AS last_trade_at
FROM token_orders o LEFT JOIN tokens t ON t.mint = o.mint
WHERE o.status = 'executed'
GROUP BY o.mint, t.symbol
