WITH candidates AS (
    SELECT *, 'stored' AS matched_by FROM ${stored_song_lookup}
    UNION ALL
    SELECT title, artist_name, duration, song_id, artist_id, 'delivery' FROM song_records WHERE song_id IS NOT NULL
)
SELECT file_date, line_no, song_id, artist_id, matched_by
FROM ${plays} LEFT JOIN candidates USING (song, artist, length)
QUALIFY row_number() OVER (PARTITION BY file_date, line_no ORDER BY matched_by DESC, song_id, artist_id NULLS LAST) = 1
