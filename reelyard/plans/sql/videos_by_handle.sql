-- Each user's 10 newest videos with the creator handle.
SELECT u.handle, r.rank, r.id, r.user_id, r.title, r.description, r.playback_hls_url, r.duration_s, r.visibility,
       r.created_at, u.handle AS creator_handle
FROM (SELECT v.*, row_number() OVER (PARTITION BY v.user_id ORDER BY v.created_at DESC, v.id)::INT AS rank
      FROM videos v WHERE v.created_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00') r
JOIN users u ON u.id = r.user_id
WHERE r.rank <= 10
