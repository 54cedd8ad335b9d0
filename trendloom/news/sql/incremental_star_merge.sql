SELECT raw_text, label, ner_id AS id, text,
       min(CASE WHEN received < '2016-07-01' THEN 1 WHEN received < '2016-12-01' THEN 2 ELSE 3 END) AS first_batch,
       count(*) AS mentions, count(DISTINCT date) AS days
FROM {{star_rows}}
WHERE title IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
