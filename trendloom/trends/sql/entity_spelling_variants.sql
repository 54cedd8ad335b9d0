WITH long_names AS (SELECT * FROM {{entity_totals}} WHERE length(text) >= 6)
SELECT rare.*, common.text AS corrected_text, common.mentions AS corrected_mentions
FROM long_names AS rare
JOIN long_names AS common
    ON common.label = rare.label AND common.mentions >= 5 * rare.mentions
   AND abs(length(common.text) - length(rare.text)) <= 1
WHERE list_bool_or(list_transform(range(length(rare.text) + 1), lambda kept:
    left(rare.text, kept) = left(common.text, kept)
    AND (substr(rare.text, kept + 2) IN (substr(common.text, kept + 2), substr(common.text, kept + 1))
         OR substr(rare.text, kept + 1) = substr(common.text, kept + 2))))
QUALIFY row_number() OVER (PARTITION BY rare.text, rare.label ORDER BY common.mentions DESC, common.text) = 1
