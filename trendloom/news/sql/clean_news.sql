WITH raw_news AS (SELECT * FROM news_articles)
SELECT parts[1] AS year, parts[2] AS month, parts[3] AS day, title
FROM {{typed_news}}
WHERE parts[1] = 2016 AND list_count(parts) = 3 AND title <> ''
