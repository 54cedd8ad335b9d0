SELECT month, label, text, mentions, mentions / sum(mentions) OVER peers AS share,
       CAST(rank() OVER (peers ORDER BY mentions DESC) AS INTEGER) AS rank,
       sum(mentions) OVER (peers ORDER BY mentions DESC) / sum(mentions) OVER peers AS cumulative_share
FROM {{monthly_mentions}}
WINDOW peers AS (PARTITION BY month, label)
