SELECT table_name, column_name, key_value, count(*) AS orphan_rows
FROM (
    SELECT 'stored_plays' AS table_name, 'user_id' AS column_name, user_id::VARCHAR AS key_value
    FROM stored_plays ANTI JOIN stored_users USING (user_id)
    UNION ALL SELECT 'stored_plays', 'song_id', song_id FROM stored_plays ANTI JOIN stored_songs USING (song_id)
    UNION ALL SELECT 'stored_plays', 'artist_id', artist_id FROM stored_plays ANTI JOIN stored_artists USING (artist_id)
    UNION ALL SELECT 'stored_songs', 'artist_id', artist_id FROM stored_songs ANTI JOIN stored_artists USING (artist_id)
)
WHERE key_value IS NOT NULL GROUP BY ALL
