WITH counts AS (
    SELECT user_id,
           user_id IS NOT NULL
               AND user_id NOT IN (SELECT user_id FROM ${typed_events} WHERE user_id IS NOT NULL) AS erased,
           count(*) FILTER (is_user) AS users, count(*) FILTER (NOT is_user) AS plays
    FROM (SELECT user_id, true AS is_user FROM stored_users UNION ALL SELECT user_id, false FROM stored_plays)
    GROUP BY user_id
)
SELECT user_id, erased, users AS users_before, if(erased, 0, users) AS users_after,
       plays AS plays_before, if(erased, 0, plays) AS plays_after
FROM counts
