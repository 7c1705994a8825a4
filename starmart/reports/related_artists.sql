WITH members AS (
    SELECT user_id, session_id, artist_id, count(*) OVER (PARTITION BY artist_id) AS sessions
    FROM stored_plays WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND artist_id IS NOT NULL
    GROUP BY user_id, session_id, artist_id
), pairs AS (
    SELECT a.artist_id, b.artist_id AS related_id, count(*) AS shared_sessions,
           count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM members a JOIN members b USING (user_id, session_id)
    WHERE a.artist_id != b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.sessions, b.sessions HAVING count(*) >= 2
)
SELECT artist_id, row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, related_id)::INTEGER AS position,
       related_id, shared_sessions, similarity
FROM pairs QUALIFY position <= 5
