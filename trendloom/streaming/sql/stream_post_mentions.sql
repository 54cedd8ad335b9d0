SELECT title, date, text, label FROM {{mentions_by_source}} WHERE source = 'social'
