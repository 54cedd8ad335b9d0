SELECT *
FROM {{entity_mentions}}
WHERE regexp_matches(
    translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    'ballot|campaign|treaty|summit|merger|verdict'
)
