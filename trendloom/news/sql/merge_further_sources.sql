WITH zoned AS (
    SELECT headline, TRY_CAST(issued[:19] AS TIMESTAMP) AS local_time,
           coalesce(TRY_CAST(issued[20:22] AS INTEGER) * 60
                    + TRY_CAST(issued[20] || issued[24:] AS INTEGER), 0) AS offset_minutes
    FROM article_bodies
    WHERE regexp_full_match(issued, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:[0-5]\d)')
), articles AS (
    SELECT headline, local_time - to_minutes(offset_minutes) AS issued
    FROM zoned
    WHERE abs(offset_minutes) <= 18 * 60
)
SELECT source, year, month, day, title FROM {{titles_by_source}}
UNION ALL
SELECT 'articles', 2016, CAST(month(issued) AS INTEGER), CAST(day(issued) AS INTEGER), headline
FROM articles
WHERE year(issued) = 2016 AND headline <> ''
