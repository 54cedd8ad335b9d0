SELECT DISTINCT date, date_id AS id FROM {{star_rows}}
