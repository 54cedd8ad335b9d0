-- Each fact row of the tagged archive's star, shown by its dimension values.
SELECT regexp_replace(trim(title, ' '), '/[^\x20-\x5Fa-z]+/', '', 'g') AS title, date, text AS raw_text,
       regexp_replace(text, '[^\x20-\x5Fa-z]+', '', 'g') AS text, label, received
FROM {{tagged_mentions}}
