SELECT text, label, count(*) AS mentions FROM {{tagged_mentions}} GROUP BY ALL
