SELECT *, TRY(make_date(year, month, day)) AS date
FROM (
    SELECT 'news' AS source, * FROM {{clean_news}}
    UNION ALL
    SELECT 'social', * FROM {{clean_social}}
)
