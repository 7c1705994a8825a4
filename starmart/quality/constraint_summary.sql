WITH required AS (
    SELECT 'songplays' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS('^(songplay_id|start_time|user_id)$')) AS "\1" FROM stored_plays)
          ON COLUMNS(*))
    UNION ALL SELECT 'users', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS('^(user_id|first_name|last_name)$')) AS "\1" FROM stored_users)
          ON COLUMNS(*))
    UNION ALL SELECT 'songs', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS('^(song_id|title|artist_id|duration)$')) AS "\1" FROM stored_songs)
          ON COLUMNS(*))
    UNION ALL SELECT 'artists', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS('^(artist_id|artist_name)$')) AS "\1" FROM stored_artists)
          ON COLUMNS(*))
), keys(table_name, key, n, surplus) AS (
    SELECT 'songplays', 'songplay_id', count(*), count(songplay_id) - count(DISTINCT songplay_id) FROM stored_plays
    UNION ALL SELECT 'users', 'user_id', count(*), count(user_id) - count(DISTINCT user_id) FROM stored_users
    UNION ALL SELECT 'songs', 'song_id', count(*), count(song_id) - count(DISTINCT song_id) FROM stored_songs
    UNION ALL SELECT 'artists', 'artist_id', count(*), count(artist_id) - count(DISTINCT artist_id) FROM stored_artists
), checks(table_name, "check", column_name, violations) AS (
    SELECT table_name, 'not_null', name, value FROM required
    UNION ALL SELECT table_name, 'not_empty', NULL, (n = 0)::BIGINT FROM keys
    UNION ALL SELECT table_name, 'unique', key, surplus FROM keys
    UNION ALL SELECT 'songplays', 'has_parent', 'user_id', count(user_id)
    FROM stored_plays ANTI JOIN stored_users USING (user_id)
    UNION ALL SELECT 'songplays', 'has_parent', 'song_id', count(song_id)
    FROM stored_plays ANTI JOIN stored_songs USING (song_id)
    UNION ALL SELECT 'songplays', 'has_parent', 'artist_id', count(artist_id)
    FROM stored_plays ANTI JOIN stored_artists USING (artist_id)
    UNION ALL SELECT 'songs', 'has_parent', 'artist_id', count(artist_id)
    FROM stored_songs ANTI JOIN stored_artists USING (artist_id)
)
SELECT *, violations = 0 AS passed FROM checks
