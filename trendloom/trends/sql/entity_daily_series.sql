SELECT text, label, date, mentions, avg(mentions) OVER (so_far ROWS 6 PRECEDING) AS average_7d,
       CAST(sum(mentions) OVER so_far AS BIGINT) AS running_total
FROM {{filled_year}}
WHERE total >= 20
WINDOW so_far AS (PARTITION BY text, label ORDER BY date)
