SELECT artist_name, title, count(*) AS times_listened
FROM stored_plays JOIN (SELECT song_id, title FROM stored_songs) USING (song_id) JOIN stored_artists USING (artist_id)
GROUP BY ALL
ORDER BY times_listened DESC, artist_name NULLS LAST, title NULLS LAST
LIMIT 10
