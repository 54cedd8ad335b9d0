WITH keyed AS (
    SELECT *, trim(regexp_replace(lower(nfc_normalize(text)), '[ \t\n\r\x{A0}]+', ' ', 'g'), ' ') AS spaced,
           regexp_replace(regexp_replace(spaced, '^the ', ''), '[\x27\x{2019}]s$', '') AS alias_key
    FROM {{entity_totals}}
)
SELECT text, label, alias_key, first(text) OVER (aliases ORDER BY mentions DESC, text) AS canonical_text,
       mentions, CAST(sum(mentions) OVER aliases AS BIGINT) AS group_mentions
FROM keyed
WINDOW aliases AS (PARTITION BY alias_key, label)
