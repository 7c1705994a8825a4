WITH objects AS (
    SELECT source, path, line_no, map(list(field ORDER BY field), list(text ORDER BY field)) AS f
    FROM ${delivered_fields} GROUP BY ALL
), records AS (
    SELECT path, line_no, f FROM ${line_verdicts} LEFT JOIN objects USING (source, path, line_no)
    WHERE source = 'log' AND is_read AND reason IS NULL
)
SELECT path, line_no, f['artist'] AS artist, f['auth'] AS auth, f['firstName'] AS first_name, f['gender'] AS gender,
       TRY_CAST(f['itemInSession'] AS INTEGER) AS item_in_session, f['lastName'] AS last_name,
       TRY_CAST(f['length'] AS DOUBLE) AS length, f['level'] AS level, f['location'] AS location,
       f['method'] AS method, f['page'] AS page, TRY_CAST(f['registration'] AS DOUBLE) AS registration,
       TRY_CAST(f['sessionId'] AS BIGINT) AS session_id, f['song'] AS song, TRY_CAST(f['status'] AS INTEGER) AS status,
       TRY_CAST(f['ts'] AS BIGINT) AS ts, f['userAgent'] AS user_agent, f['userId'] AS userid,
       CASE WHEN regexp_full_match(f['userId'], '[0-9]{1,18}') THEN f['userId']::BIGINT END AS user_id
FROM records
