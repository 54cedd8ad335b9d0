SELECT DISTINCT start_time < TIMESTAMP '2016-02-01' AS is_earlier, userid, artist
FROM {{plays}}
WHERE artist IS NOT NULL
