-- Pages of all logins from a table named history: each login against every item of its refresh.
SELECT request_id, row_number() OVER (
         PARTITION BY request_id ORDER BY score DESC, created_at DESC, object_type, object_id)::INT AS rank,
       computed_at, object_type, object_id, creator_id, creator_handle, base_score, score
FROM (
  SELECT l.request_id, h.computed_at, h.object_type, h.object_id, h.creator_id, u.handle AS creator_handle, h.created_at,
         h.score AS base_score,
         CASE WHEN EXISTS (SELECT 1 FROM follows f WHERE f.follower_id = l.viewer_id AND f.followee_id = h.creator_id
                             AND f.follower_id <> f.followee_id AND f.created_at <= l.at)
              THEN round(h.score * 1.10, 8) ELSE h.score END::DECIMAL(22, 8) AS score
  FROM (
    SELECT r.request_id, r.at, min(u.id) AS viewer_id FROM (
      SELECT DISTINCT ON (request_id) request_id, received_at AS at, json_extract_string(body, '$.handle') AS handle
      FROM api_requests WHERE route = 'ensure_user' AND json_valid(body) AND json_type(body) = 'OBJECT'
        AND json_type(body, '$.handle') = 'VARCHAR') r LEFT JOIN users u ON u.handle = r.handle
    WHERE length(r.handle) + length(regexp_replace(r.handle, '[^\x{10000}-\x{10FFFF}]', '', 'g')) BETWEEN 2 AND 32
    GROUP BY r.request_id, r.at) l
  JOIN history h ON h.computed_at = (SELECT max(computed_at) FROM history WHERE computed_at <= l.at)
  JOIN users u ON u.id = h.creator_id)
QUALIFY rank <= 10
