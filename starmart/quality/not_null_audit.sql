SELECT table_name, column_name, row_count, row_count - filled AS null_rows, row_count = filled AS passed
FROM (
    SELECT 'stored_users' AS table_name, count(*) AS row_count,
           unnest(['user_id', 'first_name', 'last_name']) AS column_name,
           unnest([count(user_id), count(first_name), count(last_name)]) AS filled
    FROM stored_users
    UNION ALL
    SELECT 'stored_songs', count(*), unnest(['song_id', 'title', 'artist_id', 'duration']),
           unnest([count(song_id), count(title), count(artist_id), count(duration)])
    FROM stored_songs
    UNION ALL
    SELECT 'stored_artists', count(*), unnest(['artist_id', 'artist_name']),
           unnest([count(artist_id), count(artist_name)])
    FROM stored_artists
    UNION ALL
    SELECT 'stored_plays', count(*), unnest(['songplay_id', 'start_time', 'user_id']),
           unnest([count(songplay_id), count(start_time), count(user_id)])
    FROM stored_plays
)
