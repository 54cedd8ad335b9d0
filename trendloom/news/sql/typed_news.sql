-- The enclosing statement's raw_news with its date parts also as integers.
SELECT *, list_transform([year, month, day], lambda part:
           CASE WHEN regexp_full_match(part, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(part, '[\s\v]', '', 'g') AS DOUBLE)) AS INTEGER)
           END) AS parts
FROM raw_news
