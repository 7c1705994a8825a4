WITH numbered AS (
    SELECT row_number() OVER () AS play, song, artist, length FROM ${plays}
), pairs AS (
    SELECT play, song_id, unnest(['title', 'exact', 'whole_seconds']) AS rule,
           unnest([true, artist = artist_name AND length = duration,
                   artist = artist_name AND trunc(length) = trunc(duration)]) AS holds
    FROM numbered JOIN song_records ON song = title
), per_play AS (
    SELECT rule, play, count(*) AS n, count(DISTINCT song_id) AS songs FROM pairs WHERE holds GROUP BY ALL
)
SELECT rule, (SELECT count(*) FROM numbered) AS plays, count(play) AS matched_plays,
       count(*) FILTER (songs > 1) AS ambiguous_plays, coalesce(sum(n), 0)::BIGINT AS pairs
FROM (VALUES ('title'), ('exact'), ('whole_seconds')) rules(rule) LEFT JOIN per_play USING (rule)
GROUP BY rule
