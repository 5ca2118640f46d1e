-- Per genre, the ten named people with the highest mean rating over US films of that genre.
WITH us AS (SELECT row_number() OVER () AS rid, title_id, genre FROM movies WHERE contains(country, 'USA')),
genres AS (
    SELECT DISTINCT rid, title_id, trim(g) AS genre FROM (SELECT rid, title_id, unnest(string_split(genre, ',')) AS g FROM us)
    WHERE trim(g) <> ''
),
rated AS (SELECT title_id, TRY_CAST(trim(rating) AS DECIMAL(3,1)) AS rating FROM ratings),
pairs AS (
    SELECT g.genre, c.person_id, r.rating
    FROM genres g JOIN rated r ON r.title_id = g.title_id JOIN credits c ON c.title_id = g.title_id
    WHERE r.rating IS NOT NULL
),
stats AS (SELECT genre, person_id, CAST(sum(rating) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_rating,
                 CAST(count(*) AS BIGINT) AS n_credits FROM pairs GROUP BY genre, person_id),
names AS (SELECT person_id, name FROM people WHERE length(person_id) > 2 AND starts_with(person_id, 'nm')),
ranked AS (
    SELECT s.genre, CAST(row_number() OVER (PARTITION BY s.genre ORDER BY s.avg_rating DESC, s.person_id) AS INTEGER) AS rank,
           s.person_id, n.name, s.avg_rating, s.n_credits
    FROM stats s JOIN names n USING (person_id)
)
SELECT * FROM ranked WHERE rank <= 10
