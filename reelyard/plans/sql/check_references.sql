-- Non-NULL references with no parent row, counted per value.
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
GROUP BY object_id
