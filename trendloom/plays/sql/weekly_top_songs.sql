WITH totals AS (
    SELECT CAST(date_trunc('week', start_time) AS DATE) AS week, songid,
           count(DISTINCT userid) AS listeners, count(DISTINCT (userid, start_time)) AS listens
    FROM {{load_songplays}}
    WHERE songid IS NOT NULL
    GROUP BY ALL
), song_names AS (
    SELECT song_id AS songid, min(title) AS title, min(artist_name) AS artist_name FROM song_catalog GROUP BY 1
)
SELECT week,
       CAST(row_number() OVER (PARTITION BY week ORDER BY listeners DESC, listens DESC, songid) AS INTEGER) AS rank,
       songid, title, artist_name, listeners, listens
FROM totals JOIN song_names USING (songid)
QUALIFY rank <= 10
