WITH objects AS (
    SELECT source, path, line_no, map(list(field ORDER BY field), list(text ORDER BY field)) AS f
    FROM ${delivered_fields} GROUP BY ALL
), records AS (
    SELECT path, line_no, f FROM ${line_verdicts} LEFT JOIN objects USING (source, path, line_no)
    WHERE source = 'song' AND is_read AND reason IS NULL
)
SELECT path, line_no, TRY_CAST(f['num_songs'] AS INTEGER) AS num_songs, f['artist_id'] AS artist_id,
       TRY_CAST(f['artist_latitude'] AS DOUBLE) AS artist_latitude,
       TRY_CAST(f['artist_longitude'] AS DOUBLE) AS artist_longitude,
       f['artist_location'] AS artist_location, f['artist_name'] AS artist_name, f['song_id'] AS song_id,
       f['title'] AS title, TRY_CAST(f['duration'] AS DOUBLE) AS duration, TRY_CAST(f['year'] AS INTEGER) AS year
FROM records
