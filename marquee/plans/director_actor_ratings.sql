-- Each director's rated titles, split by whether the actor has an acting credit on them.
WITH rated AS (
    SELECT title_id, avg(CAST(TRY_CAST(trim(rating) AS DECIMAL(3,1)) AS DOUBLE)) AS mean FROM ratings
    WHERE TRY_CAST(trim(rating) AS DECIMAL(3,1)) IS NOT NULL GROUP BY title_id
),
directed AS (SELECT DISTINCT title_id, person_id AS director_id, mean FROM credits JOIN rated USING (title_id) WHERE category = 'director'),
acted AS (SELECT DISTINCT title_id, person_id AS actor_id FROM credits WHERE category IN ('actor', 'actress')),
pairs AS (SELECT DISTINCT director_id, actor_id FROM directed JOIN acted USING (title_id) WHERE director_id <> actor_id),
films AS (
    SELECT p.director_id, p.actor_id, d.mean, a.title_id IS NOT NULL AS together
    FROM pairs p JOIN directed d ON d.director_id = p.director_id
    LEFT JOIN acted a ON a.actor_id = p.actor_id AND a.title_id = d.title_id
)
SELECT f.director_id, f.actor_id, d.name AS director, a.name AS actor,
       count(*) FILTER (WHERE together) AS n_together, avg(mean) FILTER (WHERE together) AS mean_together,
       count(*) FILTER (WHERE NOT together) AS n_apart, avg(mean) FILTER (WHERE NOT together) AS mean_apart
FROM films f
LEFT JOIN people d ON d.person_id = f.director_id AND d.person_id LIKE 'nm%'
LEFT JOIN people a ON a.person_id = f.actor_id AND a.person_id LIKE 'nm%'
GROUP BY 1, 2, 3, 4
