SELECT path, CASE WHEN json_valid(line) THEN line END AS record
FROM json_lines
WHERE json_type(record) = 'OBJECT'
