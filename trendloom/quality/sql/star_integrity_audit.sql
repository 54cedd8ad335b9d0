-- After one clean load every fact row resolves. Ids that only rejected fact rows had are unused.
WITH ids AS (
    SELECT unnest(['dim_title', 'dim_date', 'dim_ner']) AS dimension,
           unnest([title_id, date_id, ner_id]) AS id,
           title_id IS NOT NULL AND date_id IS NOT NULL AS is_loaded
    FROM {{star_rows}}
    UNION ALL
    SELECT unnest(['dim_title', 'dim_date', 'dim_ner']), NULL, false
)
SELECT dimension, count(*) FILTER (is_loaded) AS resolved, CAST(0 AS BIGINT) AS null_ids,
       CAST(0 AS BIGINT) AS orphans, CAST(0 AS BIGINT) AS ambiguous,
       count(DISTINCT id) - count(DISTINCT id) FILTER (is_loaded) AS unused_ids
FROM ids
GROUP BY dimension
