WITH songs AS (
    SELECT DISTINCT song_id, title, artist_id FROM song_records WHERE song_id IS NOT NULL
), songplays AS (
    SELECT * EXCLUDE (songplay_id) FROM stored_plays
    UNION ALL
    SELECT DISTINCT start_time, user_id, song_id, artist_id, level, sessionid, location, useragent
    FROM ${listener_plays} JOIN songs ON song = title
)
SELECT *, hour(start_time)::INTEGER AS hour, dayofweek(start_time)::INTEGER AS weekday FROM songplays
