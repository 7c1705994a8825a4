SELECT songplay_id, min(songplay_id) OVER alike AS original_id, count(*) OVER alike AS copies
FROM stored_plays
WINDOW alike AS (PARTITION BY start_time, user_id, song_id, artist_id, level, session_id, location, user_agent)
QUALIFY songplay_id > original_id
