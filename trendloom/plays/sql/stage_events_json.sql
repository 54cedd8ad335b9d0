WITH picked AS (
    SELECT record ->> ['artist', 'auth', 'firstname', 'gender', 'lastname', 'level', 'location',
                       'method', 'page', 'song', 'useragent'] AS texts,
           record ->> ['iteminsession', 'length', 'registration', 'sessionid', 'status', 'ts',
                       'userid'] AS numbers
    FROM {{json_objects}}
    WHERE starts_with(path, 'plays/')
)
SELECT * FROM {{staged_events}}
