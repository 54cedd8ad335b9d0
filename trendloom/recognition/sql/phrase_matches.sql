-- The matches of the enclosing statement's listed(phrase, label) in its texts(content).
WITH RECURSIVE phrases AS (
    SELECT phrase, min(label) AS label,
           regexp_extract_all(phrase, '(?s)[\pL\pN]+|.') AS phrase_tokens
    FROM listed
    WHERE phrase <> ''
    GROUP BY phrase
), numbered_texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, content
    FROM (SELECT DISTINCT content FROM texts)
), tokens AS (
    SELECT text_no, unnest(parts) AS token, generate_subscripts(parts, 1) AS place
    FROM (SELECT text_no, regexp_extract_all(content, '(?s)[\pL\pN]+|.') AS parts FROM numbered_texts)
), positions AS (
    SELECT text_no, token,
           CAST(sum(length(token)) OVER in_text - length(token) AS INTEGER) AS start,
           lag(token, 1, '') OVER in_text AS token_before,
           list(token) OVER (
               in_text ROWS BETWEEN CURRENT ROW
               AND (SELECT coalesce(max(len(phrase_tokens)), 0) FROM phrases) FOLLOWING
           ) AS ahead
    FROM tokens
    WINDOW in_text AS (PARTITION BY text_no ORDER BY place)
), candidates AS MATERIALIZED (
    SELECT text_no, start, phrase, label,
           row_number() OVER (PARTITION BY text_no ORDER BY start, length(phrase) DESC) AS turn
    FROM positions JOIN phrases ON token = phrase_tokens[1]
    WHERE ahead[:len(phrase_tokens)] = phrase_tokens
      AND NOT regexp_matches(token_before || coalesce(ahead[len(phrase_tokens) + 1], ''), '[\pL\pN]')
), walk AS (
    SELECT text_no, turn, true AS kept, start + length(phrase) AS free_from
    FROM candidates
    WHERE turn = 1
    UNION ALL
    SELECT c.text_no, c.turn, c.start >= w.free_from,
           CASE WHEN c.start >= w.free_from THEN c.start + length(c.phrase) ELSE w.free_from END
    FROM walk AS w JOIN candidates AS c ON c.text_no = w.text_no AND c.turn = w.turn + 1
)
SELECT content, start, phrase AS text, label
FROM candidates JOIN walk USING (text_no, turn) JOIN numbered_texts USING (text_no)
WHERE kept
