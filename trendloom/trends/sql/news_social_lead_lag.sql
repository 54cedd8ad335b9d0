WITH daily AS (
    SELECT text, label, date, count(*) FILTER (source = 'news') AS news, count(*) FILTER (source = 'social') AS social
    FROM {{tagged_mentions}}
    WHERE date IS NOT NULL
    GROUP BY ALL
), shifts AS (
    SELECT own.text, own.label, CAST(sum(own.news) AS BIGINT) AS news_mentions,
           CAST(sum(own.social) AS BIGINT) AS social_mentions, lag_days,
           CAST(sum(own.news * coalesce(other.social, 0)) AS BIGINT) AS overlap
    FROM (SELECT *, CAST(unnest(range(-7, 8)) AS INTEGER) AS lag_days FROM daily) AS own
    LEFT JOIN daily AS other
        ON other.text = own.text AND other.label = own.label AND other.date = own.date + lag_days
    GROUP BY ALL
)
SELECT *, max(overlap) FILTER (lag_days = 0) OVER (PARTITION BY text, label) AS same_day_overlap
FROM shifts
WHERE news_mentions >= 10 AND social_mentions >= 10
QUALIFY row_number() OVER (PARTITION BY text, label ORDER BY overlap DESC, abs(lag_days), lag_days) = 1
