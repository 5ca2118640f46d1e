-- Every credit's title and person.
SELECT title_id, person_id FROM credits
