WITH records AS (
    SELECT list_transform(regexp_extract_all(line || '|', $$('(?:[^']|'')*'|[^'|]*)\|$$, 1), lambda field:
               nullif(CASE WHEN field[1] = $$'$$ THEN replace(field[2:-2], $$''$$, $$'$$) ELSE field END, '')
           ) AS fields,
           list_select(fields, [2, 3, 6, 7, 8]) AS texts
    FROM csv_lines
    WHERE starts_with(path, 'songs/') AND line_no > 2
      AND regexp_full_match(line || '|', $$(('([^']|'')*'|[^'|]*)\|){10}$$)
), accepted AS (
    SELECT texts,
           list_transform(list_select(fields, [1, 4, 5, 9, 10]), lambda number:
               CASE WHEN regexp_full_match(number, '[+-]?\d+\.?\d*')
                    THEN TRY_CAST(split_part(number, '.', 1) AS HUGEINT)
                    WHEN regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    THEN TRY_CAST(trunc(TRY_CAST(number AS DOUBLE)) AS HUGEINT)
               END) AS numbers
    FROM records
    WHERE coalesce(list_max(list_transform(texts, lambda text: length(text))), 0) <= 256
)
SELECT * FROM {{staged_songs}}
