SELECT make_date(year, CASE WHEN month BETWEEN 1 AND 12 THEN month END, 1) AS month, count(*) AS titles,
       1e0 AS share
FROM {{merge_titles}}
GROUP BY 1
