SELECT p.songplay_id, p.start_time, p.user_id, p.level, p.location, u.gender, u.level AS current_level,
       s.title, s.year AS song_year, s.duration,
       (SELECT min(artist_name) FROM stored_artists a WHERE a.artist_id = p.artist_id) AS artist_name,
       year(p.start_time)::INTEGER AS year, month(p.start_time)::INTEGER AS month
FROM stored_plays p
LEFT JOIN stored_users u ON u.user_id = p.user_id
LEFT JOIN stored_songs s ON s.song_id = p.song_id
