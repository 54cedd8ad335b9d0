WITH points AS (
    SELECT text, label, total, date - DATE '2016-01-01' AS x, mentions AS y FROM {{filled_year}}
), fits AS (
    SELECT text, label, total, regr_slope(y, x) AS slope,
           CASE WHEN min(y) < max(y) THEN corr(x, y) ** 2 END AS r_squared,
           sign(366 * sum(x * y) - sum(x) * sum(y)) AS sense
    FROM points
    GROUP BY ALL
)
SELECT text, label, total AS mentions, slope * abs(sense) AS slope, r_squared * abs(sense) AS r_squared,
       CASE sense WHEN 1 THEN 'rising' WHEN -1 THEN 'falling' ELSE 'flat' END AS direction
FROM fits
