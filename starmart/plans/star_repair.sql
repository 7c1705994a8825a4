WITH plays AS (
    SELECT min(songplay_id) AS songplay_id, user_id, song_id, artist_id
    FROM stored_plays
    GROUP BY start_time, user_id, song_id, artist_id, level, session_id, location, user_agent
), artists AS (
    SELECT * FROM stored_artists
    QUALIFY row_number() OVER (
        PARTITION BY artist_id ORDER BY artist_name, artist_location, artist_latitude, artist_longitude
    ) = 1
)
SELECT songplay_id, user_id, song_id, artist_id, artist_name, artist_location,
       (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM stored_users))::INTEGER
           + (song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM stored_songs))::INTEGER
           + (artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM stored_artists))::INTEGER
           AS placeholders
FROM plays LEFT JOIN artists USING (artist_id)
