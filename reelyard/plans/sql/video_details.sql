-- Videos named by engagement requests, with their creator handle.
WITH ids AS (
  SELECT DISTINCT json_extract_string(body, '$.videoId') AS id FROM api_requests
  WHERE route IN ('like', 'unlike', 'comment', 'uncomment') AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.videoId') = 'VARCHAR')
SELECT v.id, v.user_id, v.title, v.description, v.playback_hls_url, v.duration_s, v.visibility, v.created_at,
       v.last_engaged_at, u.handle AS creator_handle
FROM videos v JOIN users u ON u.id = v.user_id
WHERE v.id IN (SELECT id FROM ids)
