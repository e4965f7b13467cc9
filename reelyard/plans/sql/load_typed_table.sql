-- The videos table exactly as stored.
SELECT id, user_id, title, description, playback_hls_url, duration_s, visibility::SMALLINT AS visibility, created_at,
       last_engaged_at
FROM videos
