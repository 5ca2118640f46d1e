-- Per-person mean ratings with names; people without a record drop out.
WITH us AS (SELECT title_id FROM movies WHERE contains(country, 'USA')),
rated AS (SELECT title_id, TRY_CAST(trim(rating) AS DECIMAL(3,1)) AS rating FROM ratings),
pairs AS (
    SELECT c.person_id, r.rating
    FROM us u JOIN rated r ON r.title_id = u.title_id JOIN credits c ON c.title_id = u.title_id
    WHERE r.rating IS NOT NULL
),
stats AS (SELECT person_id, CAST(sum(rating) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_rating,
                 CAST(count(*) AS BIGINT) AS n_credits FROM pairs GROUP BY person_id),
names AS (SELECT person_id, name FROM people WHERE length(person_id) > 2 AND starts_with(person_id, 'nm'))
SELECT s.person_id, n.name, s.avg_rating, s.n_credits FROM stats s JOIN names n USING (person_id)
