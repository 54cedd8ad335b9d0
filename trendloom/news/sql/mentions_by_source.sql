WITH texts AS (SELECT *, trim(title, ' ') AS content FROM {{titles_by_source}})
SELECT source, content AS title, date, text, label, year, month, day
FROM texts JOIN {{name_matches}} USING (content)
