WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id, lower(trim(artist_name, ' ')) AS name FROM song_records WHERE artist_id IS NOT NULL
), reached(artist_id, other_id) AS (
    SELECT artist_id, artist_id FROM names
    UNION
    SELECT r.artist_id, b.artist_id
    FROM reached r JOIN names a ON a.artist_id = r.other_id JOIN names b ON a.name = b.name AND a.name != ''
)
SELECT artist_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY artist_id
