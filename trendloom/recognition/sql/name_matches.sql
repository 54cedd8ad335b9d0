-- The gazetteer's names in the enclosing statement's texts(content).
WITH listed AS (SELECT * FROM gazetteer)
SELECT * FROM {{phrase_matches}} WHERE label NOT IN {{numeric_labels}}
