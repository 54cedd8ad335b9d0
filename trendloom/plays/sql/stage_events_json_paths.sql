WITH picked AS (
    SELECT record ->> ['$.track.artist', '$.auth', '$.firstName', '$.gender', '$.lastName', '$.level',
                       '$.location', '$.http[0]', '$.page', '$.track.title', '$.userAgent'] AS texts,
           record ->> ['$.itemInSession', '$.track.seconds', '$.registration', '$.sessionId',
                       '$.http[1]', '$.ts', '$.userId'] AS numbers
    FROM {{json_objects}}
    WHERE starts_with(path, 'app/')
)
SELECT * FROM {{staged_events}}
