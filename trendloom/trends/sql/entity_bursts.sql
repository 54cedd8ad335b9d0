WITH daily AS {{daily_mentions}},
baselines AS (
    SELECT own.text, own.label, own.date, own.mentions,
           CAST(sum(coalesce(earlier.mentions, 0)) AS BIGINT) AS baseline_total,
           stddev_pop(coalesce(earlier.mentions, 0)) AS deviation
    FROM (SELECT *, date - CAST(unnest(range(1, 29)) AS INTEGER) AS day_before FROM daily WHERE mentions >= 4) AS own
    LEFT JOIN daily AS earlier
        ON earlier.text = own.text AND earlier.label = own.label AND earlier.date = own.day_before
    GROUP BY ALL
)
SELECT * EXCLUDE (deviation), (mentions - baseline_total / 28) / greatest(1, deviation) AS score
FROM baselines
WHERE score >= 3 - 1e-12
