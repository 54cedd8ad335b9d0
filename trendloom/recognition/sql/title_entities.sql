SELECT DISTINCT * FROM {{tagged_mentions}}
