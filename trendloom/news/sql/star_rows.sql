SELECT md5(strlen(title) || ':' || title) AS title_id,
       md5(strlen(CAST(date AS VARCHAR)) || ':' || date) AS date_id,
       md5(strlen(raw_text) || ':' || raw_text || strlen(label) || ':' || label) AS ner_id, *
FROM {{star_values}}
