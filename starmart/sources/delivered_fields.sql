SELECT l.source, l.path, l.line_no, f.key AS field, f.type AS kind, f.value ->> '$' AS text
FROM (SELECT * REPLACE (CASE WHEN is_read AND is_object THEN line END AS line) FROM ${delivered_lines}) l,
     json_each(l.line) f
QUALIFY row_number() OVER (PARTITION BY l.source, l.path, l.line_no, f.key ORDER BY f.id DESC) = 1
