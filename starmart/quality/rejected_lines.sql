SELECT source, path, line_no, reason, field, line
FROM ${line_verdicts} WHERE is_read AND NOT is_blank AND reason IS NOT NULL
