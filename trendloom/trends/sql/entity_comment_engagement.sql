WITH texts AS (SELECT title AS content, num_comments FROM social_posts WHERE num_comments >= 0)
SELECT text, label, count(*) AS posts, CAST(sum(num_comments) AS BIGINT) AS comments,
       median(CAST(num_comments AS DOUBLE)) AS median_comments,
       count(*) FILTER (num_comments > 10) / count(*) AS discussed_share
FROM texts JOIN (SELECT DISTINCT content, text, label FROM {{name_matches}}) USING (content)
GROUP BY ALL
