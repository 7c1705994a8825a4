SELECT sessionid AS session_id, min(start_time) AS started_at, max(start_time) AS ended_at, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays, coalesce(sum(length) FILTER (page = 'NextSong'), 0) AS seconds,
       count(DISTINCT user_id) AS listeners,
       list(page ORDER BY ts, iteminsession NULLS LAST, file_date, line_no)[1] AS entry_page,
       list(page ORDER BY ts, iteminsession NULLS LAST, file_date, line_no)[-1] AS exit_page
FROM ${typed_events} WHERE sessionid IS NOT NULL AND ts IS NOT NULL GROUP BY sessionid
