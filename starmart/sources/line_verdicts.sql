WITH numeric_fields(source, field, declared) AS (
    VALUES ('log', 'itemInSession', 'int'), ('log', 'length', 'double'), ('log', 'registration', 'double'),
           ('log', 'sessionId', 'bigint'), ('log', 'status', 'int'), ('log', 'ts', 'bigint'),
           ('song', 'num_songs', 'int'), ('song', 'artist_latitude', 'double'),
           ('song', 'artist_longitude', 'double'), ('song', 'duration', 'double'), ('song', 'year', 'int')
), faults AS (
    SELECT source, path, line_no, min(field) AS field
    FROM ${delivered_fields} JOIN numeric_fields USING (source, field)
    WHERE NOT CASE
        WHEN kind = 'NULL' THEN true
        WHEN declared = 'double' THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN kind NOT IN ('BIGINT', 'UBIGINT') THEN false
        WHEN declared = 'int' THEN TRY_CAST(text AS INTEGER) IS NOT NULL
        ELSE TRY_CAST(text AS BIGINT) IS NOT NULL
    END
    GROUP BY ALL
)
SELECT *, CASE WHEN NOT is_object THEN 'not_object' WHEN field IS NOT NULL THEN 'wrong_type' END AS reason
FROM ${delivered_lines} LEFT JOIN faults USING (source, path, line_no)
