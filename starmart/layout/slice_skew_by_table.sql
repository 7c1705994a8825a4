WITH keys AS (
    SELECT 'stored_plays' AS table_name, song_id AS key FROM stored_plays
    UNION ALL SELECT 'stored_songs', song_id FROM stored_songs
    UNION ALL SELECT 'stored_artists', artist_id FROM stored_artists
    UNION ALL SELECT 'stored_users', user_id::VARCHAR FROM stored_users
), placed AS (
    SELECT table_name, coalesce(('0x' || md5(key)[1])::INTEGER % 8, 0) AS slice, count(*) AS n FROM keys GROUP BY ALL
), grid AS (
    SELECT table_name, unnest(range(8))::INTEGER AS slice
    FROM (VALUES ('stored_plays'), ('stored_songs'), ('stored_artists'), ('stored_users')) t(table_name)
)
SELECT table_name, slice, coalesce(n, 0) AS row_count,
       sum(coalesce(n, 0)) OVER (PARTITION BY slice)::BIGINT AS slice_rows,
       coalesce(n, 0) / sum(n) OVER (PARTITION BY table_name) AS table_share
FROM grid LEFT JOIN placed USING (table_name, slice)
