WITH listed AS (SELECT * FROM gazetteer),
texts AS (SELECT title AS content FROM news_articles),
found AS (
    SELECT content AS title, list({'text': text, 'label': label} ORDER BY start) AS ner
    FROM {{phrase_matches}}
    GROUP BY content
)
SELECT title, coalesce(ner, []) AS ner
FROM news_articles LEFT JOIN found USING (title)
