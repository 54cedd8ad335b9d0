SELECT title_id, date_id, ner_id, title, date, text, label FROM {{star_rows}}
