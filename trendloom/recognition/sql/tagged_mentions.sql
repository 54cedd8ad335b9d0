SELECT tag_id, source, title, published, received, CAST(published AS DATE) AS date,
       tag.text AS text, tag.label AS label
FROM (SELECT *, unnest(ner) AS tag FROM tagged_titles)
WHERE tag.text IS NOT NULL AND tag.label NOT IN {{numeric_labels}}
