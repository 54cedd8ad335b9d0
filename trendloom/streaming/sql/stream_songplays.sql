WITH delivered_once AS (SELECT DISTINCT * FROM play_log)
SELECT * FROM (WITH play_log AS (SELECT * FROM delivered_once) SELECT * FROM {{load_songplays}})
