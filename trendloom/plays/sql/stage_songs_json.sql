WITH picked AS (
    SELECT record ->> ['artist_id', 'artist_name', 'artist_location', 'song_id', 'title'] AS texts,
           record ->> ['num_songs', 'artist_latitude', 'artist_longitude', 'duration', 'year'] AS numbers
    FROM {{json_objects}}
    WHERE starts_with(path, 'songs/')
), accepted AS {{staged_values}}
SELECT * FROM {{staged_songs}}
