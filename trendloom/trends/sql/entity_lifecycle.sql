WITH active AS (
    SELECT *, date - CAST(row_number() OVER in_order AS INTEGER) AS streak,
           date - lag(date) OVER in_order - 1 AS silence
    FROM {{daily_mentions}}
    WINDOW in_order AS (PARTITION BY text, label ORDER BY date)
), measured AS (
    SELECT *, mentions AS count, count(*) OVER (PARTITION BY text, label, streak) AS streak_length FROM active
)
SELECT text, label, CAST(sum(count) AS BIGINT) AS mentions, CAST(count(*) AS INTEGER) AS active_days,
       min(date) AS first_date, max(date) AS last_date, first(date ORDER BY count DESC, date) AS peak_date,
       max(count) AS peak_mentions, CAST(max(streak_length) AS INTEGER) AS longest_streak,
       CAST(coalesce(max(silence), 0) AS INTEGER) AS longest_silence
FROM measured
GROUP BY text, label
