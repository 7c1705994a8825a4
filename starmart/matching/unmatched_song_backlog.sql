SELECT artist, song, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       CASE WHEN EXISTS (SELECT 1 FROM song_records WHERE title = song AND artist_name = artist) THEN 'length_differs'
            WHEN EXISTS (SELECT 1 FROM song_records WHERE title = song) THEN 'artist_differs'
            ELSE 'title_unknown' END AS cause
FROM ${plays} ANTI JOIN song_records ON song = title AND artist = artist_name AND length = duration
WHERE artist IS NOT NULL AND song IS NOT NULL
GROUP BY artist, song
