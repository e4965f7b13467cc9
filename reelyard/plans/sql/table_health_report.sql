-- One line per table combining sizes, exact repeats, key violations, orphans and rule violations.
WITH sizes AS (
SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS n_distinct
UNION ALL
SELECT 'creators' AS table_name, (SELECT count(*) FROM creators) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM creators)) AS n_distinct
UNION ALL
SELECT 'wallet_owners' AS table_name, (SELECT count(*) FROM wallet_owners) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM wallet_owners)) AS n_distinct
UNION ALL
SELECT 'follows' AS table_name, (SELECT count(*) FROM follows) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM follows)) AS n_distinct
UNION ALL
SELECT 'posts' AS table_name, (SELECT count(*) FROM posts) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM posts)) AS n_distinct
UNION ALL
SELECT 'videos' AS table_name, (SELECT count(*) FROM videos) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM videos)) AS n_distinct
UNION ALL
SELECT 'likes' AS table_name, (SELECT count(*) FROM likes) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM likes)) AS n_distinct
UNION ALL
SELECT 'comments' AS table_name, (SELECT count(*) FROM comments) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM comments)) AS n_distinct
UNION ALL
SELECT 'tokens' AS table_name, (SELECT count(*) FROM tokens) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM tokens)) AS n_distinct
UNION ALL
SELECT 'token_orders' AS table_name, (SELECT count(*) FROM token_orders) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM token_orders)) AS n_distinct
UNION ALL
SELECT 'ledger_entries' AS table_name, (SELECT count(*) FROM ledger_entries) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger_entries)) AS n_distinct
UNION ALL
SELECT 'api_requests' AS table_name, (SELECT count(*) FROM api_requests) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM api_requests)) AS n_distinct),
uk AS (
SELECT 'users' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, count(*)::BIGINT AS n_rows
FROM users WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'users' AS table_name, 'handle' AS key_name, CAST(handle AS VARCHAR) AS key_value, count(*)::BIGINT AS n_rows
FROM users WHERE handle IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'creators' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, count(*)::BIGINT AS n_rows
FROM creators WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'creators' AS table_name, 'user_id' AS key_name, CAST(user_id AS VARCHAR) AS key_value, count(*)::BIGINT AS n_rows
FROM creators WHERE user_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'creators' AS table_name, 'wallet' AS key_name, CAST(wallet AS VARCHAR) AS key_value, count(*)::BIGINT AS n_rows
FROM creators WHERE wallet IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'creators' AS table_name, 'token_mint' AS key_name, CAST(token_mint AS VARCHAR) AS key_value, count(*)::BIGINT AS n_rows
FROM creators WHERE token_mint IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'creators' AS table_name, 'handle' AS key_name, CAST(lower(handle) AS VARCHAR) AS key_value, count(*)::BIGINT AS n_rows
FROM creators WHERE lower(handle) IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'tokens' AS table_name, 'mint' AS key_name, CAST(mint AS VARCHAR) AS key_value, count(*)::BIGINT AS n_rows
FROM tokens WHERE mint IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'wallet_owners' AS table_name, 'owner' AS key_name, CAST(owner AS VARCHAR) AS key_value, count(*)::BIGINT AS n_rows
FROM wallet_owners WHERE owner IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'posts' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, count(*)::BIGINT AS n_rows
FROM posts WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'videos' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, count(*)::BIGINT AS n_rows
FROM videos WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'comments' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, count(*)::BIGINT AS n_rows
FROM comments WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'token_orders' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, count(*)::BIGINT AS n_rows
FROM token_orders WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'ledger_entries' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, count(*)::BIGINT AS n_rows
FROM ledger_entries WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'follows' AS table_name, 'follower_id,followee_id' AS key_name, CAST(follower_id AS VARCHAR) || '|' || CAST(followee_id AS VARCHAR) AS key_value, count(*)::BIGINT AS n_rows
FROM follows WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'likes' AS table_name, 'object_type,object_id,user_id' AS key_name, CAST(object_type AS VARCHAR) || '|' || CAST(object_id AS VARCHAR) || '|' || CAST(user_id AS VARCHAR) AS key_value, count(*)::BIGINT AS n_rows
FROM likes WHERE object_type IS NOT NULL AND object_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
cr AS (
SELECT 'creators' AS table_name, 'user_id' AS column_name, user_id AS value, count(*)::BIGINT AS n_rows
FROM creators WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'wallet_owners' AS table_name, 'user_id' AS column_name, user_id AS value, count(*)::BIGINT AS n_rows
FROM wallet_owners WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'follows' AS table_name, 'follower_id' AS column_name, follower_id AS value, count(*)::BIGINT AS n_rows
FROM follows WHERE follower_id IS NOT NULL AND follower_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY follower_id
UNION ALL
SELECT 'follows' AS table_name, 'followee_id' AS column_name, followee_id AS value, count(*)::BIGINT AS n_rows
FROM follows WHERE followee_id IS NOT NULL AND followee_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY followee_id
UNION ALL
SELECT 'posts' AS table_name, 'user_id' AS column_name, user_id AS value, count(*)::BIGINT AS n_rows
FROM posts WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'videos' AS table_name, 'user_id' AS column_name, user_id AS value, count(*)::BIGINT AS n_rows
FROM videos WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'likes' AS table_name, 'user_id' AS column_name, user_id AS value, count(*)::BIGINT AS n_rows
FROM likes WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'comments' AS table_name, 'user_id' AS column_name, user_id AS value, count(*)::BIGINT AS n_rows
FROM comments WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'tokens' AS table_name, 'creator_id' AS column_name, creator_id AS value, count(*)::BIGINT AS n_rows
FROM tokens WHERE creator_id IS NOT NULL AND creator_id NOT IN (SELECT id FROM creators WHERE id IS NOT NULL) GROUP BY creator_id
UNION ALL
SELECT 'token_orders' AS table_name, 'mint' AS column_name, mint AS value, count(*)::BIGINT AS n_rows
FROM token_orders WHERE mint IS NOT NULL AND mint NOT IN (SELECT mint FROM tokens WHERE mint IS NOT NULL) GROUP BY mint
UNION ALL
SELECT 'ledger_entries' AS table_name, 'mint' AS column_name, mint AS value, count(*)::BIGINT AS n_rows
FROM ledger_entries WHERE mint IS NOT NULL AND mint NOT IN (SELECT mint FROM tokens WHERE mint IS NOT NULL) GROUP BY mint
UNION ALL
SELECT 'ledger_entries' AS table_name, 'order_id' AS column_name, order_id AS value, count(*)::BIGINT AS n_rows
FROM ledger_entries WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM token_orders WHERE id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'likes', 'object_id', object_id, count(*)::BIGINT FROM likes x
WHERE object_id IS NOT NULL AND NOT (
  (object_type = 'post' AND object_id IN (SELECT id FROM posts WHERE id IS NOT NULL))
  OR (object_type = 'video' AND object_id IN (SELECT id FROM videos WHERE id IS NOT NULL)))
GROUP BY object_id
UNION ALL
SELECT 'comments', 'object_id', object_id, count(*)::BIGINT FROM comments x
WHERE object_id IS NOT NULL AND NOT (
  (object_type = 'post' AND object_id IN (SELECT id FROM posts WHERE id IS NOT NULL))
  OR (object_type = 'video' AND object_id IN (SELECT id FROM videos WHERE id IS NOT NULL)))
GROUP BY object_id),
cv AS (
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
SELECT 'videos.user_id_not_null' AS rule, count(*) FILTER (WHERE coalesce(user_id IS NULL, false))::BIGINT AS violations FROM videos)
SELECT s.table_name, s.n_rows::BIGINT AS n_rows, (s.n_rows - s.n_distinct)::BIGINT AS n_repeated_rows,
       coalesce((SELECT sum(n_rows) FROM uk WHERE uk.table_name = s.table_name), 0)::BIGINT AS n_key_violations,
       coalesce((SELECT sum(n_rows) FROM cr WHERE cr.table_name = s.table_name), 0)::BIGINT AS n_orphans,
       coalesce((SELECT sum(violations) FROM cv WHERE split_part(cv.rule, '.', 1) = s.table_name), 0)::BIGINT
         AS n_rule_violations
FROM sizes s
