WITH weekly AS (
    SELECT text, label, CAST(date_trunc('week', date) AS DATE) AS week, CAST(sum(mentions) AS BIGINT) AS mentions
    FROM {{daily_mentions}}
    GROUP BY 1, 2, 3
), scored AS (
    SELECT own.*, CAST(coalesce(sum(earlier.mentions), 0) AS BIGINT) AS prior,
           (4 * own.mentions + 4) / (prior + 4) AS score
    FROM weekly AS own
    LEFT JOIN weekly AS earlier
        ON earlier.text = own.text AND earlier.label = own.label AND own.week - earlier.week BETWEEN 1 AND 28
    GROUP BY own.text, own.label, own.week, own.mentions
)
SELECT week,
       CAST(row_number() OVER (PARTITION BY week ORDER BY score DESC, mentions DESC, text, label) AS INTEGER) AS rank,
       text, label, mentions, prior, score
FROM scored
WHERE mentions >= 3 AND score > 1
QUALIFY rank <= 10
