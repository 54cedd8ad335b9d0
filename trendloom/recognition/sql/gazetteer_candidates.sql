WITH unlisted AS (
    SELECT *, count(*) OVER (PARTITION BY text, label) AS votes
    FROM {{tagged_mentions}}
    WHERE date IS NOT NULL AND text <> '' AND text NOT IN (SELECT phrase FROM gazetteer)
)
SELECT text AS phrase, first(label ORDER BY votes DESC, label) AS label, count(*) AS mentions,
       min(date) AS first_date, max(date) AS last_date
FROM unlisted
GROUP BY text
HAVING count(*) >= 3 AND count(DISTINCT date) > 1
