SELECT month, text, label, mentions,
       CAST(sum(mentions) OVER (PARTITION BY month) AS BIGINT) AS month_mentions
FROM {{monthly_mentions}}
