SELECT userid, sessionid, epoch_ms(min(ts)) AS started, epoch_ms(max(ts)) AS ended,
       max(ts) - min(ts) AS duration_ms, count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays,
       count(DISTINCT (artist, song)) FILTER (page = 'NextSong' AND artist || song IS NOT NULL) AS songs,
       first(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS entry_page,
       last(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS exit_page
FROM (SELECT DISTINCT * FROM play_log)
WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts > 0 AND ts < 253402300800000
GROUP BY userid, sessionid
