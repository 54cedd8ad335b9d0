WITH star AS {{star_values}},
one_load AS (
    SELECT 'dim_title' AS table_name, count(DISTINCT title) AS loaded, count(DISTINCT title) AS distinct_keys,
           least(count(*) - count(title), 1) AS rejected
    FROM star
    UNION ALL
    SELECT 'dim_date', count(DISTINCT date), count(DISTINCT date), least(count(*) - count(date), 1) FROM star
    UNION ALL
    SELECT 'dim_ner', count(DISTINCT (raw_text, label)), count(DISTINCT (raw_text, label)), 0 FROM star
    UNION ALL
    SELECT 'fact_news', count(*) FILTER (complete),
           count(DISTINCT (title, date, raw_text, label)) FILTER (complete), count(*) FILTER (NOT complete)
    FROM (SELECT *, title IS NOT NULL AND date IS NOT NULL AS complete FROM star)
)
SELECT load_no, table_name, copies * loaded AS row_count, distinct_keys, rejected
FROM (SELECT *, unnest([1, 2, 3]) AS load_no, unnest([1, 2, 1]) AS copies FROM one_load)
