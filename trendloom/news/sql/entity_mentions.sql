SELECT * EXCLUDE (source) FROM {{mentions_by_source}}
