SELECT row_label, num_comments, title, created_utc FROM social_posts
