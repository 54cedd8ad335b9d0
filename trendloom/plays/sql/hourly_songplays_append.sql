SELECT date_trunc('hour', start_time) AS hour_start, count(*) AS fact_rows, count(DISTINCT playid) AS playids,
       CAST(least(greatest(date_diff('hour', TIMESTAMP '2016-01-15 16:00:00', hour_start), 0), 4) AS INTEGER) AS run_no
FROM {{load_songplays}}
GROUP BY hour_start
