SELECT DISTINCT song_id AS songid, title, artist_id AS artistid, year,
       TRY_CAST(trunc(duration) AS DECIMAL(18, 0)) AS duration
FROM song_catalog
WHERE song_id IS NOT NULL
