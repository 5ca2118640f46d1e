-- Credit rows pointing to a missing title or a missing person record.
WITH t AS (SELECT DISTINCT title_id FROM movies),
p AS (SELECT DISTINCT person_id FROM people WHERE length(person_id) > 2 AND starts_with(person_id, 'nm'))
SELECT c.title_id, c.ordering, c.person_id, t.title_id IS NULL AS missing_title, p.person_id IS NULL AS missing_person
FROM credits c LEFT JOIN t ON t.title_id = c.title_id LEFT JOIN p ON p.person_id = c.person_id
WHERE t.title_id IS NULL OR p.person_id IS NULL
