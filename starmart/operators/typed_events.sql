SELECT *,
       CASE WHEN regexp_full_match(userid, '[0-9]{1,18}') THEN userid::BIGINT END AS user_id,
       epoch_ms(ts) AS start_time,
       epoch_ms(ts)::DATE AS play_date
FROM log_events
