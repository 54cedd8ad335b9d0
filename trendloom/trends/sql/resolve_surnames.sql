WITH people AS (
    SELECT text, date, count(*) AS mentions
    FROM {{tagged_mentions}}
    WHERE label = 'PERSON' AND text <> '' AND date IS NOT NULL
    GROUP BY ALL
), candidates AS (
    SELECT bare.text AS surname, bare.date, bare.mentions, named.text AS full_name,
           CAST(coalesce(sum(named.mentions), 0) AS BIGINT) AS support
    FROM people AS bare
    LEFT JOIN (SELECT *, string_split(text, ' ')[-1] AS ending FROM people WHERE contains(text, ' ')) AS named
        ON ending = bare.text AND bare.date - named.date BETWEEN 0 AND 30
    WHERE NOT contains(bare.text, ' ')
    GROUP BY ALL
)
SELECT surname, date, mentions, count(full_name) AS candidates,
       first(full_name ORDER BY support DESC, full_name) AS full_name, max(support) AS support
FROM candidates
GROUP BY surname, date, mentions
