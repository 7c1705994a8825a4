SELECT * FROM (
    SELECT 'users' AS table_name, userid AS key_value,
           count(DISTINCT (firstname, lastname, gender, level)) AS versions, count(*) AS source_rows
    FROM ${plays} GROUP BY userid
    UNION ALL
    SELECT 'songs', song_id, count(DISTINCT (title, artist_id, year, duration)), count(*)
    FROM song_records GROUP BY song_id
    UNION ALL
    SELECT 'artists', artist_id, count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude)),
           count(*)
    FROM song_records GROUP BY artist_id
)
WHERE key_value IS NOT NULL AND versions > 1
