WITH sightings AS (SELECT * FROM {{title_entities}} WHERE published IS NOT NULL)
SELECT post.tag_id, post.text, post.label, news.tag_id AS news_tag_id,
       (epoch_us(post.published) - epoch_us(news.published)) // 1000000 AS delay_seconds
FROM sightings AS post
LEFT JOIN sightings AS news
    ON news.source = 'news' AND news.text = post.text AND news.label = post.label
   AND news.published BETWEEN post.published - INTERVAL 72 HOUR AND post.published
WHERE post.source = 'social'
QUALIFY row_number() OVER (
    PARTITION BY post.tag_id, post.text, post.label ORDER BY news.published DESC, news.tag_id DESC
) = 1
