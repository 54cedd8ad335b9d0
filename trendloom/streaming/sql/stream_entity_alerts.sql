SELECT text, label, date, tag_id, received AS alerted_at
FROM {{tagged_mentions}}
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY text, label, date ORDER BY received, tag_id) = 3
