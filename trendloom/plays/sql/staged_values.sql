-- The enclosing statement's picked(texts, numbers) without overlong records, numbers made whole.
SELECT texts,
       list_transform(numbers, lambda number:
           CASE WHEN regexp_full_match(number, '-?(0|[1-9]\d*)(\.\d+)?')
                THEN TRY_CAST(split_part(number, '.', 1) AS HUGEINT)
                WHEN regexp_full_match(number, '-?(0|[1-9]\d*)(\.\d+)?[eE][+-]?\d+')
                THEN TRY_CAST(trunc(TRY_CAST(number AS DOUBLE)) AS HUGEINT)
           END) AS numbers
FROM picked
WHERE coalesce(list_max(list_transform(texts, lambda text: length(text))), 0) <= 256
