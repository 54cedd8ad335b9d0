SELECT DISTINCT ner_id AS id, text, label FROM {{star_rows}}
