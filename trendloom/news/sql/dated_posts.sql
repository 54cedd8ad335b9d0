SELECT *, make_timestamp(
           CASE WHEN created_utc BETWEEN -62135596800 AND 253402300799 THEN created_utc END * 1000000
       ) AS created
FROM social_posts
