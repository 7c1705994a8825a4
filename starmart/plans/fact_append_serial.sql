SELECT * FROM stored_plays
UNION ALL
SELECT (SELECT coalesce(max(songplay_id), 0) FROM stored_plays) + row_number() OVER (ORDER BY file_date, line_no),
       start_time, user_id, song_id, artist_id, level, sessionid, location, useragent
FROM ${listener_plays} LEFT JOIN ${stored_song_lookup} USING (song, artist, length)
