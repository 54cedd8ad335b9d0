WITH counts AS (
    SELECT text, label, peak_date, trim(title, ' ') AS title, count(*) AS mentions
    FROM {{tagged_mentions}} JOIN {{entity_lifecycle}} AS life USING (text, label)
    WHERE life.mentions >= 5 AND date = peak_date AND title IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT text, label,
       CAST(row_number() OVER (PARTITION BY text, label ORDER BY mentions DESC, title) AS INTEGER) AS rank,
       peak_date, title, mentions
FROM counts
QUALIFY rank <= 3
