SELECT CAST(year(created) AS INTEGER) AS year, CAST(month(created) AS INTEGER) AS month,
       CAST(day(created) AS INTEGER) AS day, title
FROM {{dated_posts}}
WHERE year(created) = 2016 AND num_comments > 10 AND title <> ''
