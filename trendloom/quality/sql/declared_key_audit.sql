WITH per_key (table_name, copies) AS (
    SELECT 'songplays', count(*) FROM {{load_songplays}} GROUP BY playid
    UNION ALL SELECT 'users', count(*) FROM {{load_users}} GROUP BY userid
    UNION ALL SELECT 'songs', count(*) FROM {{load_songs}} GROUP BY songid
    UNION ALL
    SELECT 'fact_news', count(*)
    FROM {{star_values}}
    WHERE title IS NOT NULL AND date IS NOT NULL
    GROUP BY title, date, raw_text, label
    UNION ALL SELECT unnest(['songplays', 'users', 'songs', 'fact_news']), 0
)
SELECT table_name, CAST(sum(copies) AS BIGINT) AS row_count, count(*) FILTER (copies > 0) AS distinct_keys,
       count(*) FILTER (copies > 1) AS repeated_keys, row_count - distinct_keys AS surplus_rows,
       max(copies) AS most_copies
FROM per_key
GROUP BY table_name
