SELECT news.tag_id, count(*) AS echoes, min(post.published) AS first_echo, max(post.published) AS last_echo
FROM tagged_titles AS news
JOIN tagged_titles AS post
    ON trim(post.title, ' ') = trim(news.title, ' ')
   AND post.published BETWEEN news.published AND news.published + INTERVAL 24 HOUR
WHERE news.source = 'news' AND post.source = 'social' AND trim(news.title, ' ') <> ''
GROUP BY news.tag_id
