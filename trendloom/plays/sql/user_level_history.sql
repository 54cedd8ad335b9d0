WITH changes AS (
    SELECT *
    FROM (SELECT userid, ts, max(level) AS level FROM {{plays}} WHERE level IS NOT NULL GROUP BY userid, ts)
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY userid ORDER BY ts)
)
SELECT userid, CAST(row_number() OVER in_order AS INTEGER) AS version, level, epoch_ms(ts) AS valid_from,
       epoch_ms(lead(ts) OVER in_order) AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY userid ORDER BY ts)
