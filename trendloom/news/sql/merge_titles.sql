SELECT year, month, day, title FROM {{titles_by_source}}
