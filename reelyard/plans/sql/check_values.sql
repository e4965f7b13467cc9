-- Rows breaking each not-null and check rule; check rules pass on NULL.
SELECT 'token_orders.amount_in_positive' AS rule, count(*) FILTER (WHERE coalesce(amount_in <= 0, false))::BIGINT AS violations FROM token_orders
UNION ALL
SELECT 'token_orders.amount_out_nonnegative' AS rule, count(*) FILTER (WHERE coalesce(amount_out < 0, false))::BIGINT AS violations FROM token_orders
UNION ALL
SELECT 'token_orders.side_known' AS rule, count(*) FILTER (WHERE coalesce(side NOT IN ('buy', 'sell'), false))::BIGINT AS violations FROM token_orders
UNION ALL
SELECT 'token_orders.payer_not_null' AS rule, count(*) FILTER (WHERE coalesce(payer IS NULL, false))::BIGINT AS violations FROM token_orders
UNION ALL
SELECT 'tokens.decimals_range' AS rule, count(*) FILTER (WHERE coalesce(decimals NOT BETWEEN 0 AND 9, false))::BIGINT AS violations FROM tokens
UNION ALL
SELECT 'tokens.symbol_not_null' AS rule, count(*) FILTER (WHERE coalesce(symbol IS NULL, false))::BIGINT AS violations FROM tokens
UNION ALL
SELECT 'tokens.decimals_not_null' AS rule, count(*) FILTER (WHERE coalesce(decimals IS NULL, false))::BIGINT AS violations FROM tokens
UNION ALL
SELECT 'tokens.initial_supply_not_null' AS rule, count(*) FILTER (WHERE coalesce(initial_supply IS NULL, false))::BIGINT AS violations FROM tokens
UNION ALL
SELECT 'tokens.created_at_not_null' AS rule, count(*) FILTER (WHERE coalesce(created_at IS NULL, false))::BIGINT AS violations FROM tokens
UNION ALL
SELECT 'videos.visibility_known' AS rule, count(*) FILTER (WHERE coalesce(visibility NOT IN (0, 1, 2), false))::BIGINT AS violations FROM videos
UNION ALL
SELECT 'videos.user_id_not_null' AS rule, count(*) FILTER (WHERE coalesce(user_id IS NULL, false))::BIGINT AS violations FROM videos
