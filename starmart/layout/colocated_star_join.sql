SELECT song_id, title, count(*) AS plays, count(DISTINCT user_id) AS listeners, count(*) * duration AS seconds
FROM stored_plays JOIN stored_songs USING (song_id)
GROUP BY song_id, title, duration
