SELECT *, make_timestamp(ts // 1000 * 1000000) AS start_time,
       CASE WHEN abs(length) < 1e18 THEN trunc(length) END AS whole_length
FROM play_log
WHERE page = 'NextSong' AND userid IS NOT NULL AND ts > 0 AND ts < 253402300800000
