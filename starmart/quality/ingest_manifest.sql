SELECT source, path, is_read, count(*) FILTER (NOT is_blank) AS lines,
       count(*) FILTER (is_read AND reason IS NULL) AS records,
       count(*) FILTER (is_read AND NOT is_blank AND reason IS NOT NULL) AS rejected
FROM ${line_verdicts} GROUP BY ALL
