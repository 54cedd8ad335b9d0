-- The enclosing statement's accepted(texts, numbers) as catalogue columns.
SELECT TRY_CAST(numbers[1] AS INTEGER) AS num_songs, texts[1] AS artist_id, texts[2] AS artist_name,
       TRY_CAST(numbers[2] AS DECIMAL(18, 0)) AS artist_latitude,
       TRY_CAST(numbers[3] AS DECIMAL(18, 0)) AS artist_longitude, texts[3] AS artist_location,
       texts[4] AS song_id, texts[5] AS title, TRY_CAST(numbers[4] AS DECIMAL(18, 0)) AS duration,
       TRY_CAST(numbers[5] AS INTEGER) AS year
FROM accepted
