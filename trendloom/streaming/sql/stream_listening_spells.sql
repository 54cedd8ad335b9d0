WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) AS gap
    FROM (SELECT DISTINCT userid, ts FROM {{plays}})
), spells AS (
    SELECT *, count(*) FILTER (gap > 30 * 60 * 1000) OVER (PARTITION BY userid ORDER BY ts) AS spell FROM gaps
)
SELECT userid, epoch_ms(min(ts)) AS started, epoch_ms(max(ts)) AS ended, count(*) AS plays
FROM spells
GROUP BY userid, spell
