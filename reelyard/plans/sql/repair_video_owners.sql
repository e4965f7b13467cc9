-- Ownerless videos go to the user with handle 'system', or are hidden when there is none.
WITH fb AS (SELECT min(id) AS id FROM users WHERE handle = 'system')
SELECT v.id, CASE WHEN v.user_id IS NULL THEN fb.id ELSE v.user_id END AS user_id,
       CASE WHEN v.user_id IS NULL AND fb.id IS NULL THEN 2 ELSE v.visibility END::SMALLINT AS visibility
FROM videos v, fb
