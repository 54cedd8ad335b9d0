WITH with_old AS (
    WITH listed AS (SELECT * FROM gazetteer WHERE added_on IS NULL OR added_on < DATE '2016-07-01'),
    texts AS (SELECT trim(title, ' ') AS content FROM {{merge_titles}})
    SELECT text, label, count(*) AS mentions
    FROM texts JOIN {{phrase_matches}} USING (content)
    WHERE label NOT IN {{numeric_labels}}
    GROUP BY ALL
), with_new AS (
    SELECT text, label, count(*) AS mentions FROM {{entity_mentions}} GROUP BY ALL
)
SELECT text, label, coalesce(with_old.mentions, 0) AS mentions_before,
       coalesce(with_new.mentions, 0) AS mentions_after, mentions_after - mentions_before AS change
FROM with_old FULL JOIN with_new USING (text, label)
WHERE change <> 0
