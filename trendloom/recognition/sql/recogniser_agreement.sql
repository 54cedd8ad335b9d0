WITH listed AS (SELECT * FROM gazetteer),
texts AS (
    SELECT tag_id, title AS content, ner FROM tagged_titles WHERE title IS NOT NULL AND ner IS NOT NULL
), tags AS (
    SELECT tag_id, tag.text AS text, tag.label AS label, count(*) AS tagged
    FROM (SELECT tag_id, unnest(ner) AS tag FROM texts)
    WHERE tag.text IS NOT NULL AND tag.label IS NOT NULL
    GROUP BY ALL
), matches AS (
    SELECT tag_id, text, label, count(*) AS found
    FROM texts JOIN {{phrase_matches}} USING (content)
    GROUP BY ALL
), totals AS (
    SELECT label,
           CAST(coalesce(sum(tagged), 0) AS BIGINT) AS tagged,
           CAST(coalesce(sum(found), 0) AS BIGINT) AS found,
           CAST(sum(least(coalesce(tagged, 0), coalesce(found, 0))) AS BIGINT) AS agreed
    FROM tags FULL JOIN matches USING (tag_id, text, label)
    GROUP BY label
)
SELECT *, agreed / nullif(found, 0) AS "precision", agreed / nullif(tagged, 0) AS recall,
       2 * agreed / (tagged + found) AS f1
FROM totals
