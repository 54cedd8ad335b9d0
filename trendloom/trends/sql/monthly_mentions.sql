SELECT text, label, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS mentions
FROM {{tagged_mentions}}
WHERE date IS NOT NULL
GROUP BY ALL
