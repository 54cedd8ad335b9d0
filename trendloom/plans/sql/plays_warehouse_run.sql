WITH landed AS (
    SELECT (SELECT count(*) FROM play_log) AS events, (SELECT count(*) FROM song_catalog) AS records
), staging_events AS (
    SELECT * FROM play_log WHERE coalesce(length(CAST(COLUMNS(*) AS VARCHAR)), 0) <= 256
), staging_songs AS (
    SELECT * FROM song_catalog WHERE coalesce(length(CAST(COLUMNS(*) AS VARCHAR)), 0) <= 256
), sizes (table_name, row_count, distinct_keys, filled_keys, rejected) AS (
    WITH play_log AS (SELECT * FROM staging_events), song_catalog AS (SELECT * FROM staging_songs)
    SELECT 'staging_events', count(*), count(DISTINCT userid), count(userid),
           (SELECT events FROM landed) - count(*)
    FROM play_log
    UNION ALL
    SELECT 'staging_songs', count(*), count(DISTINCT song_id), count(song_id),
           (SELECT records FROM landed) - count(*)
    FROM song_catalog
    UNION ALL
    SELECT 'songplays', count(*), count(DISTINCT playid), count(playid), 0 FROM {{load_songplays}}
    UNION ALL
    SELECT 'users', count(*), count(DISTINCT userid), count(userid), 0 FROM {{load_users}}
    UNION ALL
    SELECT 'songs', count(*), count(DISTINCT songid), count(songid), 0 FROM {{load_songs}}
    UNION ALL
    SELECT 'artists', count(*), count(DISTINCT artistid), count(artistid), 0 FROM {{load_artists}}
    UNION ALL
    SELECT 'time', count(*), count(DISTINCT start_time), count(start_time), 0 FROM {{load_time}}
)
SELECT table_name, row_count, distinct_keys, row_count - filled_keys AS null_keys, rejected FROM sizes
