-- Each archived line with its unquoted fields, empty ones as null; no list if it is malformed.
SELECT *,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
           list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1), lambda field:
               nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, ''))
       END AS fields
FROM csv_lines
