SELECT *, false AS inserted FROM stored_songs
UNION ALL
SELECT song_id, title, artist_id, year, duration, true
FROM song_records ANTI JOIN stored_songs USING (song_id)
WHERE COLUMNS(['song_id', 'title', 'artist_id', 'artist_name', 'duration']) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY track_id) = 1
