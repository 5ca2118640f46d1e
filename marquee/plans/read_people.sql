-- Real person records.
SELECT person_id, name FROM people WHERE length(person_id) > 2 AND starts_with(person_id, 'nm')
