SELECT date, regexp_replace(found.text, '[^\x20-\x5Fa-z]+', '', 'g') AS text, label, count(*) AS mentions,
       count(DISTINCT regexp_replace(title, '/[^\x20-\x5Fa-z]+/', '', 'g')) AS titles,
       count(DISTINCT found.text) AS entities
FROM {{entity_mentions}} AS found
WHERE date IS NOT NULL
GROUP BY 1, 2, 3
