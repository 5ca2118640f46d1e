-- Real person records: ids longer than two characters starting with 'nm'.
SELECT person_id, name FROM people WHERE length(person_id) > 2 AND starts_with(person_id, 'nm')
