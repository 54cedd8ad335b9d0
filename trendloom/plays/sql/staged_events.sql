SELECT texts[1] AS artist, texts[2] AS auth, texts[3] AS firstname, texts[4] AS gender,
       TRY_CAST(numbers[1] AS INTEGER) AS iteminsession, texts[5] AS lastname,
       TRY_CAST(numbers[2] AS DECIMAL(18, 0)) AS length, texts[6] AS level, texts[7] AS location,
       texts[8] AS method, texts[9] AS page, TRY_CAST(numbers[3] AS DECIMAL(18, 0)) AS registration,
       TRY_CAST(numbers[4] AS BIGINT) AS sessionid, texts[10] AS song,
       TRY_CAST(numbers[5] AS INTEGER) AS status, TRY_CAST(numbers[6] AS BIGINT) AS ts,
       texts[11] AS useragent, TRY_CAST(numbers[7] AS BIGINT) AS userid
FROM {{staged_values}}
