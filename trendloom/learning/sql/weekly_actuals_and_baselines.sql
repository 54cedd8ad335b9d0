SELECT text, label, week, count(*) FILTER (date - week BETWEEN 0 AND 6) AS actual,
       count(*) FILTER (DATE '2016-12-05' - date BETWEEN 1 AND 56) / 8 AS baseline
FROM (SELECT *, DATE '2016-12-05' + unnest([0, 7, 14, 21]) AS week FROM {{tagged_mentions}})
GROUP BY text, label, week
HAVING count(*) FILTER (date < DATE '2016-12-05') >= 10
