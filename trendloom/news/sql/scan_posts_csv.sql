WITH posts AS (
    SELECT fields, fields[1] AS row_label, fields[3] AS title,
           CASE WHEN regexp_full_match(fields[2], '[+-]?\d+') THEN TRY_CAST(fields[2] AS INTEGER) END AS num_comments,
           CASE WHEN regexp_full_match(fields[4], '[+-]?\d+') THEN TRY_CAST(fields[4] AS BIGINT) END AS created_utc
    FROM {{comma_separated_fields}}
    WHERE starts_with(path, 'posts/') AND line_no > 1 AND line <> ''
)
SELECT row_label, num_comments, title, created_utc,
       len(fields) IS DISTINCT FROM 4
           OR (fields[2] IS NOT NULL AND num_comments IS NULL)
           OR (fields[4] IS NOT NULL AND created_utc IS NULL) AS damaged
FROM posts
