-- The size of each table of the star that the enclosing statement's json_lines give.
WITH events AS {{stage_events_json}}, records AS (
    SELECT * FROM song_catalog WHERE coalesce(length(CAST(COLUMNS(*) AS VARCHAR)), 0) <= 256
), sizes (table_name, row_count, distinct_keys) AS (
    WITH play_log AS (SELECT * FROM events), song_catalog AS (SELECT * FROM records)
    SELECT 'songplays', count(*), count(DISTINCT playid) FROM {{load_songplays}}
    UNION ALL
    SELECT 'users', count(*), count(DISTINCT userid) FROM {{load_users}}
    UNION ALL
    SELECT 'songs', count(*), count(DISTINCT songid) FROM {{load_songs}}
    UNION ALL
    SELECT 'artists', count(*), count(DISTINCT artistid) FROM {{load_artists}}
    UNION ALL
    SELECT 'time', count(*), count(DISTINCT start_time) FROM {{load_time}}
)
SELECT * FROM sizes
