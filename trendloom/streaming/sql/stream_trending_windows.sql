WITH windowed AS (
    SELECT text, label, time_bucket(INTERVAL 6 HOUR, published) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM {{tagged_mentions}}
    WHERE published IS NOT NULL
)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, text, label) AS INTEGER) AS rank,
       window_start + INTERVAL 24 HOUR AS window_end, text, label, count(*) AS mentions
FROM windowed
GROUP BY window_start, text, label
QUALIFY rank <= 5
