WITH counts AS {{monthly_mentions}},
shifted AS (SELECT * REPLACE (CAST(month + INTERVAL 1 MONTH AS DATE) AS month) FROM counts),
paired AS (
    SELECT text, label, month, coalesce(counts.mentions, 0) AS mentions, coalesce(shifted.mentions, 0) AS previous
    FROM counts FULL JOIN shifted USING (text, label, month)
)
SELECT *, mentions - previous AS change, (mentions - previous) / nullif(previous, 0) AS growth
FROM paired
WHERE month <= (SELECT max(month) FROM counts)
