WITH starts AS (
    SELECT *,
           make_timestamp(
               CASE WHEN ts // 1000 BETWEEN -62135596800 AND 253402300799 THEN ts // 1000 END * 1000000
           ) AS start_time,
           CASE WHEN abs(length) < 1e18 THEN trunc(length) END AS whole_length
    FROM play_log
    WHERE page = 'NextSong' AND coalesce(ts, sessionid) IS NOT NULL
)
SELECT md5(sessionid || CAST(start_time AS VARCHAR)) AS playid, start_time, userid, level,
       song_id AS songid, artist_id AS artistid, sessionid, location, useragent AS user_agent
FROM starts
LEFT JOIN song_catalog ON song = title AND artist = artist_name AND whole_length = trunc(duration)
