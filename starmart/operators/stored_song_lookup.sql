SELECT title AS song, artist_name AS artist, duration AS length, song_id, artist_id
FROM stored_songs JOIN stored_artists USING (artist_id)
QUALIFY row_number() OVER (PARTITION BY title, artist_name, duration ORDER BY song_id) = 1
