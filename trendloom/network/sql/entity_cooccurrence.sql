WITH named AS (
    SELECT tag_id, text, label, count(*) OVER (PARTITION BY text, label) AS titles FROM {{title_entities}}
)
SELECT a.text AS text_a, a.label AS label_a, b.text AS text_b, b.label AS label_b, count(*) AS together,
       a.titles AS titles_a, b.titles AS titles_b,
       count(*) * (SELECT count(DISTINCT tag_id) FROM named) / (a.titles * b.titles) AS lift
FROM named AS a JOIN named AS b ON a.tag_id = b.tag_id AND (a.text, a.label) < (b.text, b.label)
GROUP BY a.text, a.label, b.text, b.label, a.titles, b.titles
HAVING together >= 2
