WITH records AS (
    SELECT title, artist_name, trunc(duration) AS duration, song_id, artist_id, 'catalog' AS origin
    FROM song_catalog
    UNION ALL
    SELECT title, artist_name, duration, song_id, artist_id, 'late' FROM {{stage_songs_json}}
), first_records AS (
    SELECT * FROM records QUALIFY origin = min(origin) OVER (PARTITION BY title, artist_name, duration)
)
SELECT md5(strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS playid, start_time, userid, level,
       song_id AS songid, artist_id AS artistid, sessionid, location, useragent AS user_agent,
       coalesce(origin, 'none') AS matched_in
FROM {{plays}}
LEFT JOIN first_records ON song = title AND artist = artist_name AND whole_length = duration
