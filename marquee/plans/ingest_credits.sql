-- Every credit row, repeats included.
SELECT title_id, person_id, ordering, category FROM credits
