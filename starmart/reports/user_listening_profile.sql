WITH favourites AS (
    SELECT user_id, artist AS top_artist FROM ${listener_plays} WHERE artist IS NOT NULL GROUP BY user_id, artist
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist) = 1
)
SELECT user_id, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT play_date) AS active_days, count(DISTINCT artist) AS artists,
       coalesce(sum(length), 0) AS seconds, top_artist, min(start_time) AS first_play, max(start_time) AS last_play
FROM ${listener_plays} LEFT JOIN favourites USING (user_id) GROUP BY user_id, top_artist
