SELECT row_label, title, created_utc, num_comments > 10 AS discussed
FROM social_posts
WHERE created_utc >= 1475280000 AND title IS NOT NULL AND num_comments IS NOT NULL
