WITH runs (run_no, cutoff) AS (
    VALUES (0, DATE '-infinity'), (1, DATE '2016-03-15'), (2, DATE '2016-07-01'), (3, DATE '2016-07-01')
), judged AS (
    SELECT *, title IS NOT NULL AND date >= cutoff AS remains, title IS NOT NULL AND date < cutoff AS archived
    FROM runs LEFT JOIN {{star_values}} ON true
), sizes AS (
    SELECT run_no,
           count(DISTINCT title) FILTER (run_no = 0 OR remains) AS dim_title,
           count(DISTINCT date) FILTER (run_no = 0 OR remains) AS dim_date,
           count(DISTINCT (raw_text, label)) FILTER (label IS NOT NULL) AS dim_ner,
           count(*) FILTER (remains) AS fact_news,
           count(DISTINCT (date_trunc('month', date), raw_text, label)) FILTER (archived) AS fact_monthly,
           count(*) FILTER (archived) AS folded
    FROM judged
    GROUP BY run_no
)
SELECT run_no, table_name, row_count,
       CASE table_name WHEN 'fact_news' THEN row_count WHEN 'fact_monthly' THEN folded END AS mentions
FROM sizes UNPIVOT (row_count FOR table_name IN (dim_title, dim_date, dim_ner, fact_news, fact_monthly))
