WITH played AS (
    SELECT DISTINCT userid, sessionid, ts, length FROM ${plays} WHERE ts IS NOT NULL AND length >= 1
), starts AS (
    SELECT ts AS moment, count(*) AS started FROM played GROUP BY ts
), running AS (
    SELECT moment, started, count(*) AS streams
    FROM starts JOIN played ON ts <= moment AND moment < ts + floor(length) * 1000 GROUP BY ALL
)
SELECT date_trunc('hour', epoch_ms(moment)) AS hour_start, sum(started)::BIGINT AS started, max(streams) AS peak,
       epoch_ms(first(moment ORDER BY streams DESC, moment)) AS peak_at
FROM running GROUP BY ALL
