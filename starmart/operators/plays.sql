SELECT * FROM ${typed_events} WHERE page = 'NextSong'
