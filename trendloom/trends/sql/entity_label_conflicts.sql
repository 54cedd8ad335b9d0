SELECT text, list(label ORDER BY label) AS labels, CAST(sum(totals.mentions) AS BIGINT) AS mentions,
       first(label ORDER BY totals.mentions DESC, label) AS majority_label,
       max(totals.mentions) / sum(totals.mentions) AS majority_share
FROM {{entity_totals}} AS totals
GROUP BY text
HAVING count(*) > 1
