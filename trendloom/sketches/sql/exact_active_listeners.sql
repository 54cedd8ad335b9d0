WITH played AS (SELECT CAST(start_time AS DATE) AS played_on, userid FROM {{plays}}),
dates AS (SELECT played_on AS date, count(*) AS plays FROM played GROUP BY played_on)
SELECT date, plays,
       count(DISTINCT userid) FILTER (played_on = date) AS listeners_1d,
       count(DISTINCT userid) FILTER (date - played_on < 7) AS listeners_7d,
       count(DISTINCT userid) AS listeners_28d
FROM dates JOIN played ON date - played_on BETWEEN 0 AND 27
GROUP BY date, plays
