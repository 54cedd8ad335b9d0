SELECT DISTINCT userid, firstname AS first_name, lastname AS last_name, gender, level
FROM play_log
WHERE page = 'NextSong' AND userid IS NOT NULL
