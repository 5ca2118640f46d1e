-- Every credit on a US film paired with each of the film's parsable ratings.
SELECT c.person_id, TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) AS rating
FROM movies m JOIN ratings r ON r.title_id = m.title_id JOIN credits c ON c.title_id = m.title_id
WHERE contains(m.country, 'USA') AND TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) IS NOT NULL
