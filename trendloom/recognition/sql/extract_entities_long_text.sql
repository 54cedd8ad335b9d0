WITH texts AS (SELECT unnest([body, headline]) AS content FROM article_bodies),
found AS (
    SELECT md5(content) AS digest, text, label, count(*) AS mentions, min(start) AS first_offset
    FROM {{name_matches}}
    GROUP BY ALL
)
SELECT article_id, b.text, b.label, b.mentions, b.first_offset, h.text IS NOT NULL AS in_headline
FROM article_bodies
JOIN found AS b ON b.digest = md5(body)
LEFT JOIN found AS h ON h.digest = md5(headline) AND h.text = b.text
