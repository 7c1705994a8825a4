WITH texts AS (
    SELECT 'log_events' AS table_name, column_name, text
    FROM (SELECT * FROM log_events UNION ALL BY NAME SELECT NULL AS page)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        artist, auth, firstname, gender, lastname, level, location, method, page, song, useragent, userid))
    UNION ALL
    SELECT 'song_records', column_name, text
    FROM (SELECT * FROM song_records UNION ALL BY NAME SELECT NULL AS title)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (artist_id, artist_location, artist_name, song_id, title))
)
SELECT table_name, column_name, max(length(text))::INTEGER AS max_chars, max(strlen(text))::INTEGER AS max_bytes,
       count(*) FILTER (length(text) > 256) AS over_chars, count(*) FILTER (strlen(text) > 256) AS over_bytes
FROM texts GROUP BY ALL
