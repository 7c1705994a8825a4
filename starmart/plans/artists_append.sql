SELECT * FROM stored_artists
UNION ALL BY NAME
SELECT DISTINCT COLUMNS('^artist_') FROM song_records WHERE artist_id IS NOT NULL
