SELECT text, label, date, count(*) AS mentions FROM {{tagged_mentions}} WHERE date IS NOT NULL GROUP BY ALL
