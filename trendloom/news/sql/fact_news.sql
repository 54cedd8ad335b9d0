SELECT title_id, date_id, ner_id FROM {{star_rows}}
