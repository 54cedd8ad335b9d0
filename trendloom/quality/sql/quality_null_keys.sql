WITH counts (table_name, key_column, row_count, filled) AS (
    SELECT 'artists', 'artistid', count(*), count(artistid) FROM {{load_artists}}
    UNION ALL SELECT 'songs', 'songid', count(*), count(songid) FROM {{load_songs}}
    UNION ALL SELECT 'users', 'userid', count(*), count(userid) FROM {{load_users}}
    UNION ALL SELECT 'play_log', 'userid', count(*), count(userid) FROM play_log
    UNION ALL SELECT 'play_log', 'sessionid', count(*), count(sessionid) FROM play_log
    UNION ALL SELECT 'song_catalog', 'song_id', count(*), count(song_id) FROM song_catalog
    UNION ALL SELECT 'song_catalog', 'artist_id', count(*), count(artist_id) FROM song_catalog
)
SELECT table_name, key_column, row_count, row_count - filled AS null_keys, row_count = filled AS passed
FROM counts
