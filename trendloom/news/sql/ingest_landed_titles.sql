WITH lines AS {{comma_separated_fields}}, records AS (
    SELECT * FROM lines WHERE line_no > 1 AND line <> ''
), raw_news AS (
    SELECT path, line,
           fields IS NULL OR list_sort(list_filter(names, lambda name: name IN ('year', 'month', 'day', 'title')))
               IS DISTINCT FROM ['day', 'month', 'title', 'year'] AS malformed,
           fields[list_position(names, 'year')] AS year, fields[list_position(names, 'month')] AS month,
           fields[list_position(names, 'day')] AS day, fields[list_position(names, 'title')] AS title
    FROM records LEFT JOIN (SELECT path, fields AS names FROM lines WHERE line_no = 1) USING (path)
    WHERE starts_with(path, 'news/')
), social_posts AS (
    SELECT path, line, fields IS NULL AS malformed, fields[3] AS title,
           CASE WHEN regexp_full_match(fields[2], '[+-]?\d+') THEN TRY_CAST(fields[2] AS INTEGER) END AS num_comments,
           CASE WHEN regexp_full_match(fields[4], '[+-]?\d+') THEN TRY_CAST(fields[4] AS BIGINT) END AS created_utc
    FROM records
    WHERE starts_with(path, 'posts/')
), judged AS (
    SELECT *, NOT malformed AND wanted AND parts[1] = 2016 AND list_count(parts) = 3 AND title <> '' AS kept
    FROM (
        SELECT path, line, malformed, title, parts, true AS wanted FROM {{typed_news}}
        UNION ALL
        SELECT path, line, malformed, title, CAST([year(created), month(created), day(created)] AS INTEGER[]),
               num_comments > 10
        FROM {{dated_posts}}
    )
)
SELECT path, CASE WHEN malformed THEN 'malformed' WHEN kept THEN 'kept' ELSE 'dropped' END AS outcome,
       CASE WHEN kept THEN parts[1] END AS year, CASE WHEN kept THEN parts[2] END AS month,
       CASE WHEN kept THEN parts[3] END AS day, CASE WHEN kept THEN title END AS title,
       CASE WHEN malformed THEN line END AS line
FROM judged
