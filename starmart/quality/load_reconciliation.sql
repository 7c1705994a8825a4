WITH files AS (
    SELECT file_date, count(*) AS rows_read, count(*) FILTER (page = 'NextSong') AS plays FROM log_events GROUP BY ALL
), paired AS (
    SELECT file_date, count(*) FILTER (track_id IS NULL) AS unmatched, count(track_id) AS pairs,
           count(DISTINCT (ts, userid, song_id, artist_id, level, sessionid, location, useragent))
               FILTER (track_id IS NOT NULL) AS facts
    FROM ${plays} LEFT JOIN song_records ON song = title GROUP BY ALL
)
SELECT file_date, rows_read, rows_read - plays AS other_rows, plays, coalesce(unmatched, 0) AS unmatched_plays,
       coalesce(pairs, 0) AS pairs, coalesce(facts, 0) AS fact_rows
FROM files LEFT JOIN paired USING (file_date)
