SELECT DISTINCT artist_id AS artistid, artist_name AS name, artist_location AS location,
       TRY_CAST(trunc(artist_latitude) AS DECIMAL(18, 0)) AS lattitude,
       TRY_CAST(trunc(artist_longitude) AS DECIMAL(18, 0)) AS longitude
FROM song_catalog
WHERE artist_id IS NOT NULL
