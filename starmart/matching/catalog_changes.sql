WITH delivered AS (
    SELECT DISTINCT ON (song_id) * FROM song_records WHERE song_id IS NOT NULL ORDER BY track_id
), compared AS (
    SELECT song_id, concat_ws(',',
        CASE WHEN d.title IS DISTINCT FROM s.title THEN 'title' END,
        CASE WHEN d.artist_id IS DISTINCT FROM s.artist_id THEN 'artist_id' END,
        CASE WHEN d.year IS DISTINCT FROM s.year THEN 'year' END,
        CASE WHEN d.duration IS DISTINCT FROM s.duration THEN 'duration' END) AS changed_columns
    FROM delivered d JOIN stored_songs s USING (song_id)
)
SELECT song_id, 'changed' AS change, changed_columns FROM compared WHERE changed_columns != ''
UNION ALL SELECT song_id, 'added', NULL FROM delivered ANTI JOIN stored_songs USING (song_id)
UNION ALL SELECT song_id, 'missing', NULL FROM stored_songs ANTI JOIN delivered USING (song_id)
