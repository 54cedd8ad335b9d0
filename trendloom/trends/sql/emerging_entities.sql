WITH sightings AS (
    SELECT *, min(date) OVER (PARTITION BY text, label) AS first_date, date - first_date <= 13 AS is_early
    FROM {{tagged_mentions}}
    WHERE date IS NOT NULL
)
SELECT text, label, first_date, first(tag_id ORDER BY published, tag_id) AS first_tag_id,
       count(*) FILTER (is_early) AS early_mentions,
       CAST(count(DISTINCT date) FILTER (is_early) AS INTEGER) AS early_days,
       count(*) FILTER (NOT is_early) AS later_mentions
FROM sightings
WHERE first_date >= DATE '2016-02-01'
GROUP BY text, label, first_date
HAVING early_mentions >= 3 AND early_days >= 2
