WITH archive AS (
    SELECT *, CASE WHEN path < 'plays/2016/01' THEN 1 WHEN path >= 'plays/2016/02' THEN 2 ELSE 3 END AS lands_in
    FROM json_lines
    WHERE starts_with(path, 'plays/')
), states AS (
    SELECT 1 AS run_no, *
    FROM (WITH json_lines AS (SELECT * FROM archive WHERE lands_in <= 1) SELECT * FROM {{delivered_star_sizes}})
    UNION ALL
    SELECT 2 AS run_no, *
    FROM (WITH json_lines AS (SELECT * FROM archive WHERE lands_in <= 2) SELECT * FROM {{delivered_star_sizes}})
    UNION ALL
    SELECT 3 AS run_no, *
    FROM (WITH json_lines AS (SELECT * FROM archive WHERE lands_in <= 3) SELECT * FROM {{delivered_star_sizes}})
    UNION ALL
    SELECT 4 AS run_no, *
    FROM (WITH json_lines AS (SELECT * FROM archive WHERE lands_in <= 4) SELECT * FROM {{delivered_star_sizes}})
)
SELECT run_no, table_name, row_count - lag(row_count, 1, 0) OVER (PARTITION BY table_name ORDER BY run_no) AS added,
       row_count, distinct_keys, (SELECT count(DISTINCT path) FROM archive WHERE lands_in = run_no) AS new_files
FROM states
