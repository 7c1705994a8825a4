SELECT *, false AS inserted FROM stored_artists
UNION ALL BY NAME
SELECT COLUMNS('^artist_'), true AS inserted
FROM song_records ANTI JOIN stored_artists USING (artist_id)
WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY track_id) = 1
