SELECT md5(strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS playid, start_time, userid, level,
       song_id AS songid, artist_id AS artistid, sessionid, location, useragent AS user_agent
FROM {{plays}}
LEFT JOIN song_catalog ON song = title AND artist = artist_name AND whole_length = trunc(duration)
