SELECT CAST(row_number() OVER (ORDER BY date NULLS FIRST) AS INTEGER) AS position, date, count(*) AS titles
FROM {{titles_by_source}}
GROUP BY date
ORDER BY position
