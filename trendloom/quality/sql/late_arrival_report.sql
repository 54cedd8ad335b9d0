WITH expected AS (
    SELECT DATE '2016-01-01' + CAST(range AS INTEGER) AS date, unnest(['news', 'social']) AS source
    FROM range(366)
)
SELECT date, source, count(tag_id) AS titles, count(*) FILTER (received > date + INTERVAL 31 HOUR) AS late,
       late / nullif(titles, 0) AS late_share, max(received) AS complete_at
FROM expected
LEFT JOIN (SELECT *, CAST(published AS DATE) AS date FROM tagged_titles) USING (date, source)
GROUP BY date, source
