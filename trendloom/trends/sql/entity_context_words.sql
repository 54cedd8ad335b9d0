WITH title_words AS (
    SELECT DISTINCT tag_id,
           translate(unnest(regexp_extract_all(title, '\pL{4,}')),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
    FROM tagged_titles
), frequent AS (
    SELECT tag_id, text, label,
           regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '\pL{4,}') AS own_words
    FROM {{title_entities}}
    QUALIFY count(*) OVER (PARTITION BY text, label) >= 5
), scored AS (
    SELECT text, label, word, count(*) AS together, word_titles, together * together / word_titles AS score
    FROM frequent
    JOIN (SELECT *, count(*) OVER (PARTITION BY word) AS word_titles FROM title_words) USING (tag_id)
    WHERE NOT list_contains(own_words, word)
    GROUP BY text, label, word, word_titles
    HAVING together >= 2
)
SELECT text, label,
       CAST(row_number() OVER (PARTITION BY text, label ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, together, word_titles, score
FROM scored
QUALIFY rank <= 5
