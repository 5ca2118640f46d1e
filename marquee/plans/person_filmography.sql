-- Per credited person: credits, titles, active years and mean title rating, any country.
WITH per_title AS (SELECT person_id, title_id, count(*) AS n FROM credits GROUP BY person_id, title_id),
years AS (
    SELECT title_id, min(y) AS y0, max(y) AS y1
    FROM (SELECT title_id, CASE WHEN regexp_full_match(trim(year_raw), '[0-9]{4}') THEN TRY_CAST(trim(year_raw) AS INTEGER) END AS y FROM movies)
    GROUP BY title_id
),
rated AS (
    SELECT title_id, CAST(sum(rating) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS title_mean
    FROM (SELECT title_id, TRY_CAST(trim(rating) AS DECIMAL(3,1)) AS rating FROM ratings)
    WHERE rating IS NOT NULL GROUP BY title_id
),
agg AS (
    SELECT p.person_id, CAST(sum(p.n) AS BIGINT) AS n_credits, CAST(count(*) AS BIGINT) AS n_titles,
           min(y.y0) AS first_year, max(y.y1) AS last_year, CAST(count(r.title_mean) AS BIGINT) AS n_rated,
           avg(r.title_mean) AS mean_rating
    FROM per_title p LEFT JOIN years y USING (title_id) LEFT JOIN rated r USING (title_id)
    GROUP BY p.person_id
)
SELECT a.person_id, n.name, a.n_credits, a.n_titles, CAST(a.first_year AS INTEGER) AS first_year,
       CAST(a.last_year AS INTEGER) AS last_year, a.n_rated, a.mean_rating
FROM agg a LEFT JOIN (SELECT person_id, name FROM people WHERE starts_with(person_id, 'nm')) n USING (person_id)
