SELECT text, label, md5(strlen(text) || ':' || text || strlen(label) || ':' || label) AS id,
       min(published) AS first_seen, max(published) AS last_seen, count(*) AS mentions
FROM {{tagged_mentions}}
GROUP BY text, label
