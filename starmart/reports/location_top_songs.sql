SELECT location, row_number() OVER (PARTITION BY location ORDER BY plays DESC, song_id)::INTEGER AS position,
       song_id, title, plays, plays / sum(plays) OVER (PARTITION BY location) AS share
FROM (
    SELECT location, song_id, title, count(*) AS plays
    FROM stored_plays JOIN stored_songs USING (song_id) WHERE location IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 3
