WITH seen AS (
    SELECT source, field, count(*) AS present, count(*) FILTER (kind = 'NULL') AS nulls,
           list(DISTINCT kind) FILTER (kind != 'NULL') AS kinds
    FROM ${delivered_fields} GROUP BY ALL
)
SELECT source, field,
       CASE WHEN list_has_all(['BIGINT', 'UBIGINT'], kinds) THEN 'bigint'
            WHEN list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], kinds) THEN 'double'
            WHEN kinds IN (['BOOLEAN'], ['OBJECT'], ['ARRAY']) THEN lower(kinds[1])
            ELSE 'string' END AS inferred_type,
       present, nulls,
       CASE source
            WHEN 'log' THEN field IN (
                'artist', 'auth', 'firstName', 'gender', 'itemInSession', 'lastName', 'length', 'level', 'location',
                'method', 'page', 'registration', 'sessionId', 'song', 'status', 'ts', 'userAgent', 'userId')
            ELSE field IN (
                'num_songs', 'artist_id', 'artist_latitude', 'artist_longitude', 'artist_location', 'artist_name',
                'song_id', 'title', 'duration', 'year')
       END AS declared
FROM seen
