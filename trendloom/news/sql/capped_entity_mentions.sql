WITH texts AS MATERIALIZED (
    SELECT *, trim(title, ' ') AS content FROM {{titles_by_source}} ORDER BY month, day, content LIMIT 2000
)
SELECT content AS title, date, text, label, year, month, day
FROM texts JOIN {{name_matches}} USING (content)
