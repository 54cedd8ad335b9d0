WITH requests AS (
    SELECT artist, song, length, unnest(['truncate', 'round']) AS mode,
           unnest([whole_length, CASE WHEN whole_length IS NOT NULL THEN round(length) END]) AS whole
    FROM {{plays}}
), records AS (
    SELECT artist_name, title, unnest(['truncate', 'round']) AS record_mode,
           unnest([trunc(duration), round(duration)]) AS duration
    FROM song_catalog
), outcomes AS (
    SELECT mode,
           CASE WHEN artist IS NULL OR song IS NULL OR length IS NULL THEN 'incomplete'
                WHEN EXISTS (SELECT 1 FROM records WHERE artist_name = artist AND title = song
                             AND record_mode = mode AND duration = whole) THEN 'matched'
                WHEN EXISTS (SELECT 1 FROM records WHERE artist_name = artist AND title = song)
                    THEN 'duration_differs'
                WHEN EXISTS (SELECT 1 FROM records WHERE artist_name = artist) THEN 'unknown_song'
                ELSE 'unknown_artist' END AS outcome
    FROM requests
)
SELECT mode, outcome, count(*) AS plays FROM outcomes GROUP BY ALL
