WITH by_period AS (
    SELECT tag_id, {'text': text, 'label': label} AS entity, label, coalesce(source, '(unknown)') AS source,
           unnest([strftime(date, '%Y-%m'), strftime(date, '%Y-Q') || quarter(date), strftime(date, '%Y'),
                   '(all)']) AS period
    FROM {{tagged_mentions}}
    WHERE date IS NOT NULL
)
SELECT period, coalesce(by_period.label, '(all)') AS label, coalesce(by_period.source, '(all)') AS source,
       count(*) AS mentions, count(DISTINCT tag_id) AS titles, count(DISTINCT entity) AS entities
FROM by_period
GROUP BY period, CUBE (by_period.label, by_period.source)
