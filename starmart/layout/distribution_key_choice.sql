WITH keys AS (
    SELECT 'song_id' AS name, song_id AS key FROM stored_plays
    UNION ALL SELECT 'artist_id', artist_id FROM stored_plays
    UNION ALL SELECT 'user_id', user_id::VARCHAR FROM stored_plays
    UNION ALL SELECT 'session_id', session_id::VARCHAR FROM stored_plays
), per_value AS (
    SELECT name, count(*) AS n FROM keys WHERE key IS NOT NULL GROUP BY name, key
), per_slice AS (
    SELECT name, count(*) AS n FROM keys GROUP BY name, coalesce(('0x' || md5(key)[1])::INTEGER % 8, 0)
), summary AS (
    SELECT key_column,
           (SELECT count(*) FROM per_value WHERE name = key_column) AS distinct_values,
           (SELECT count(*) FROM keys WHERE name = key_column AND key IS NULL) AS null_rows,
           (SELECT coalesce(max(n), 0) FROM per_value WHERE name = key_column) AS top_value_rows,
           (SELECT coalesce(max(n), 0) FROM per_slice WHERE name = key_column) AS largest_slice_rows
    FROM (VALUES ('song_id'), ('artist_id'), ('user_id'), ('session_id')) t(key_column)
)
SELECT *, largest_slice_rows * 8 / nullif((SELECT count(*) FROM stored_plays), 0) AS skew FROM summary
