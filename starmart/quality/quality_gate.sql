SELECT *, row_count >= 1 AS passed
FROM (
    SELECT 'songplays' AS table_name, count(*) AS row_count FROM stored_plays
    UNION ALL SELECT 'users', count(*) FROM stored_users
    UNION ALL SELECT 'songs', count(*) FROM stored_songs
    UNION ALL SELECT 'artists', count(*) FROM stored_artists
    UNION ALL SELECT 'time', 0
)
