-- Key values held by two or more rows; keys with a NULL part never collide.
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
FROM likes WHERE object_type IS NOT NULL AND object_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
