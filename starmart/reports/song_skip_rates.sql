WITH played AS (
    SELECT DISTINCT sessionid, ts, artist, song, length FROM ${plays} WHERE sessionid IS NOT NULL AND ts IS NOT NULL
), gaps AS (
    SELECT *, min(ts) OVER (PARTITION BY sessionid ORDER BY ts RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) - ts
           AS gap
    FROM played
)
SELECT artist, song, count(*) AS plays, count(*) FILTER (gap IS NOT NULL AND length IS NOT NULL) AS judged,
       count(*) FILTER (gap < length * 500) AS skipped, skipped / nullif(judged, 0) AS skip_rate
FROM gaps WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY artist, song
