WITH songs AS (
    SELECT song_id,
           song_id IS NULL OR title IS NULL OR artist_id IS NULL OR duration IS NULL AS has_null,
           song_id IS NOT NULL
               AND (count(*) OVER (PARTITION BY song_id) > 1 OR song_id IN (SELECT song_id FROM stored_songs))
               AS bad_key,
           artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM stored_artists) AS is_orphan
    FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records)
), loaded_songs AS (
    SELECT song_id FROM stored_songs UNION ALL SELECT song_id FROM songs WHERE NOT (has_null OR bad_key OR is_orphan)
), offers AS (
    SELECT 'songs' AS table_name, has_null, bad_key, is_orphan FROM songs
    UNION ALL
    SELECT 'songplays', start_time IS NULL OR user_id IS NULL, count(*) OVER (PARTITION BY songplay_id) > 1,
           artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM stored_artists)
               OR user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM stored_users)
               OR song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM loaded_songs)
    FROM stored_plays
), counts AS (
    SELECT table_name, stored, count(has_null) AS offered, count(*) FILTER (has_null) AS null_rows,
           count(*) FILTER (bad_key) AS key_rows, count(*) FILTER (is_orphan) AS orphan_rows,
           count(*) FILTER (NOT (has_null OR bad_key OR is_orphan)) AS sound
    FROM (SELECT 'songs' AS table_name, count(*) AS stored FROM stored_songs UNION ALL SELECT 'songplays', 0)
    LEFT JOIN offers USING (table_name)
    GROUP BY ALL
)
SELECT table_name, 1 AS attempt, offered, null_rows, key_rows, orphan_rows, sound = offered AS accepted,
       stored + if(sound = offered, sound, 0) AS rows_after
FROM counts
UNION ALL
SELECT table_name, 2, sound, 0, 0, 0, true, stored + sound FROM counts WHERE sound < offered
