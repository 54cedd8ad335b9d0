WITH earliest AS (
    SELECT *
    FROM {{load_songplays}}
    ORDER BY start_time, userid, level NULLS FIRST, songid NULLS FIRST, artistid NULLS FIRST,
             sessionid NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST
    LIMIT 100
)
SELECT * FROM earliest UNION ALL SELECT * FROM earliest
