WITH events AS (
    SELECT * FROM ${typed_events} WHERE ts IS NOT NULL AND user_id IS NOT NULL
), entries AS (
    SELECT user_id AS listener, min(start_time) AS entered_at FROM events
    WHERE page = 'NextSong' AND level = 'free' GROUP BY user_id
), offers AS (
    SELECT *, (SELECT min(start_time) FROM events
               WHERE user_id = listener AND page = 'Upgrade' AND start_time > entered_at) AS offered_at
    FROM entries
), submissions AS (
    SELECT *, (SELECT min(start_time) FROM events
               WHERE user_id = listener AND page = 'Submit Upgrade' AND start_time > offered_at) AS submitted_at
    FROM offers
), payments AS (
    SELECT *, (SELECT min(start_time) FROM events
               WHERE user_id = listener AND page = 'NextSong' AND level = 'paid'
                 AND start_time > submitted_at) AS paid_at
    FROM submissions
)
SELECT date_trunc('week', entered_at)::DATE AS entry_week, count(*) AS entered, count(offered_at) AS saw_offer,
       count(submitted_at) AS submitted, count(paid_at) AS played_paid
FROM payments GROUP BY ALL
