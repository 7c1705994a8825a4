SELECT * FROM stored_plays WHERE song_id IS NOT NULL
