WITH phrases AS (
    SELECT doc_id,
           list_filter(
               regexp_extract_all(text, '\p{Lu}\pL*(?: \p{Lu}\pL*)*|\pL+'),
               lambda phrase: regexp_matches(phrase, '^\p{Lu}')
           ) AS found
    FROM documents
), entities AS (
    SELECT doc_id, CAST(generate_subscripts(found, 1) - 1 AS INTEGER) AS position, unnest(found) AS text
    FROM phrases
)
SELECT *, CASE WHEN len(string_split(text, ' ')) = 2 THEN 'PERSON' ELSE 'ORG' END AS label
FROM entities
