SELECT *, plays / sum(plays) OVER (PARTITION BY level) AS share
FROM (
    SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
           coalesce(level, '(unknown)') AS level, count(*) AS plays, count(DISTINCT userid) AS listeners
    FROM {{plays}}
    GROUP BY 1, 2, 3
)
