WITH merged AS {{merge_titles}}
SELECT 'month' AS grain, month AS period, year, count(*) AS titles FROM merged GROUP BY year, month
UNION ALL
SELECT 'day_of_month', day, year, count(*) FROM merged GROUP BY year, day
