SELECT DISTINCT title, title_id AS id FROM {{star_rows}}
