WITH counts AS (
    SELECT text, label, count(*) FILTER (source = 'news') AS news_mentions,
           count(*) FILTER (source = 'social') AS social_mentions
    FROM {{mentions_by_source}}
    GROUP BY ALL
)
SELECT *, news_mentions / greatest(sum(news_mentions) OVER (), 1) AS news_share,
       social_mentions / greatest(sum(social_mentions) OVER (), 1) AS social_share,
       CASE sign(news_share - social_share) WHEN 1 THEN 'news' WHEN -1 THEN 'social' ELSE 'even' END AS leaning
FROM counts
