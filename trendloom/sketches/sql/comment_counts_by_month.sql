SELECT CAST(date_trunc('month', created) AS DATE) AS month, list(num_comments) AS comments
FROM {{dated_posts}}
WHERE created IS NOT NULL AND num_comments >= 0
GROUP BY month
