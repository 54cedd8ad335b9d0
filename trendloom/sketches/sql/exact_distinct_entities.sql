WITH by_period AS (
    SELECT *, unnest([CAST(date AS VARCHAR), strftime(date, '%Y-%m'), '(all)']) AS period
    FROM {{tagged_mentions}}
    WHERE date IS NOT NULL
)
SELECT period, count(*) AS mentions, count(DISTINCT (text, label)) AS entities,
       count(DISTINCT title) AS titles
FROM by_period
GROUP BY period
