-- Every day of 2016 for each entity with ten or more mentions in that year.
WITH daily AS (SELECT * FROM {{daily_mentions}} WHERE year(date) = 2016),
calendar AS (
    SELECT *, DATE '2016-01-01' + CAST(unnest(range(366)) AS INTEGER) AS date
    FROM (SELECT text, label, CAST(sum(mentions) AS BIGINT) AS total FROM daily GROUP BY ALL)
    WHERE total >= 10
)
SELECT text, label, total, date, coalesce(mentions, 0) AS mentions
FROM calendar LEFT JOIN daily USING (text, label, date)
