WITH raw_news AS (SELECT * FROM news_articles),
sources AS (
    SELECT 'news' AS source, count(*) AS rows_read,
           count(*) FILTER (title <> '' AND year <> '' AND month <> '' AND day <> '') AS complete_raw,
           count(*) FILTER (title <> '' AND list_count(parts) = 3) AS complete_typed,
           (SELECT count(*) FROM {{clean_news}}) AS in_year,
           (SELECT count(*) FROM {{clean_news}}) AS kept
    FROM {{typed_news}}
    UNION ALL
    SELECT 'social', count(*), count(created_utc) FILTER (title <> ''), count(created) FILTER (title <> ''),
           count(*) FILTER (title <> '' AND year(created) = 2016),
           (SELECT count(*) FROM {{clean_social}})
    FROM {{dated_posts}}
)
SELECT * FROM sources
UNION ALL
SELECT 'total', CAST(sum(COLUMNS(* EXCLUDE (source))) AS BIGINT) FROM sources
