WITH weekly AS (
    SELECT text, label, (date - DATE '2016-01-04') // 7 AS week, sum(mentions) AS mentions
    FROM {{daily_mentions}}
    WHERE date - DATE '2016-01-04' BETWEEN 0 AND 363
    GROUP BY 1, 2, 3
), notable AS (
    SELECT text, label
    FROM weekly
    GROUP BY text, label
    HAVING sum(mentions) >= 5 AND 10000 * sum(mentions) >= (SELECT sum(mentions) FROM weekly)
), series AS (
    SELECT text, label, week, coalesce(mentions, 0) AS mentions
    FROM (SELECT *, unnest(range(52)) AS week FROM notable) LEFT JOIN weekly USING (text, label, week)
)
SELECT a.text AS text_a, a.label AS label_a, b.text AS text_b, b.label AS label_b,
       corr(a.mentions, b.mentions) AS correlation
FROM series AS a JOIN series AS b ON a.week = b.week AND (a.text, a.label) < (b.text, b.label)
GROUP BY 1, 2, 3, 4
HAVING correlation >= 0.6 AND isfinite(correlation)
