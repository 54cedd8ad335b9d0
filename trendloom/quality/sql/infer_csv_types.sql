WITH cells AS (
    SELECT path, line_no, len(fields) AS width, unnest(fields) AS value,
           CAST(generate_subscripts(fields, 1) - 1 AS INTEGER) AS position
    FROM {{comma_separated_fields}}
    WHERE starts_with(path, 'news/') OR starts_with(path, 'posts/')
), headers AS (
    SELECT path, width, position, coalesce(value, '_c' || position) AS name FROM cells WHERE line_no = 1
), body AS (
    SELECT *, regexp_full_match(value, '[+-]?\d+') AS is_integer FROM cells WHERE line_no > 1
)
SELECT path, position, name,
       CASE WHEN bool_and(is_integer) AND count(TRY_CAST(value AS INTEGER)) = count(value) THEN 'int'
            WHEN bool_and(is_integer) AND count(TRY_CAST(value AS BIGINT)) = count(value) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
            ELSE 'string' END AS data_type,
       count(value) AS filled_values, count(line_no) - count(value) AS empty_values
FROM headers LEFT JOIN body USING (path, width, position)
GROUP BY path, position, name
