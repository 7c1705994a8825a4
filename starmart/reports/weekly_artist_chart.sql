WITH counts AS (
    SELECT date_trunc('week', play_date)::DATE AS week_start, artist, count(*) AS plays
    FROM ${plays} WHERE ts IS NOT NULL AND artist IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist)::INTEGER AS position FROM counts
)
SELECT this.week_start, this.position, this.artist, this.plays, earlier.position AS previous_position
FROM ranked this LEFT JOIN ranked earlier ON earlier.artist = this.artist AND earlier.week_start = this.week_start - 7
WHERE this.position <= 20
