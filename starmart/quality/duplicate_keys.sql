SELECT * FROM (
    SELECT 'stored_plays' AS table_name, songplay_id::VARCHAR AS key_value, count(DISTINCT t) AS versions,
           count(*) AS source_rows
    FROM stored_plays t GROUP BY songplay_id
    UNION ALL SELECT 'stored_users', user_id::VARCHAR, count(DISTINCT t), count(*) FROM stored_users t GROUP BY user_id
    UNION ALL SELECT 'stored_songs', song_id, count(DISTINCT t), count(*) FROM stored_songs t GROUP BY song_id
    UNION ALL SELECT 'stored_artists', artist_id, count(DISTINCT t), count(*) FROM stored_artists t GROUP BY artist_id
)
WHERE key_value IS NOT NULL AND source_rows > 1
