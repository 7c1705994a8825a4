SELECT DISTINCT track_id,
       TRY_CAST(trunc(duration) AS DECIMAL(18, 0)) AS duration_whole,
       TRY_CAST(trunc(artist_latitude) AS DECIMAL(18, 0)) AS latitude_whole,
       TRY_CAST(trunc(artist_longitude) AS DECIMAL(18, 0)) AS longitude_whole,
       TRY_CAST(round(duration) AS DECIMAL(18, 0)) AS duration_rounded,
       TRY_CAST(round(artist_latitude) AS DECIMAL(18, 0)) AS latitude_rounded,
       TRY_CAST(round(artist_longitude) AS DECIMAL(18, 0)) AS longitude_rounded,
       duration::FLOAT AS duration_real
FROM song_records
