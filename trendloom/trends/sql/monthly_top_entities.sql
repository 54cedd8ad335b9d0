WITH counts AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month,
           regexp_replace(text, '[^\x20-\x5Fa-z]+', '', 'g') AS text, label, count(*) AS mentions
    FROM {{entity_mentions}}
    WHERE date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT month,
       CAST(row_number() OVER (PARTITION BY month ORDER BY mentions DESC, text, label) AS INTEGER) AS rank,
       text, label, mentions, mentions / sum(mentions) OVER (PARTITION BY month) AS share
FROM counts
QUALIFY rank <= 10
