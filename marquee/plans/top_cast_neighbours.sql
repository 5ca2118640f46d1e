-- Brute force: for each distinct (title, cast) of the catalogue, its ten most cast-similar other films.
WITH catalogue AS (
    SELECT row_number() OVER () AS cid, m.title_id, m.cast_raw, TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) AS rating
    FROM movies m JOIN ratings r ON r.title_id = m.title_id
    WHERE contains(m.country, 'USA') AND regexp_full_match(trim(m.year_raw), '[0-9]{4}')
      AND TRY_CAST(trim(m.year_raw) AS INTEGER) >= 2000 AND TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) IS NOT NULL
),
cat_names AS (
    SELECT cid, name, count(*) AS c
    FROM (SELECT cid, unnest(string_split(cast_raw, ', ')) AS name FROM catalogue WHERE cast_raw <> '')
    GROUP BY cid, name
),
films AS (SELECT DISTINCT title_id, cast_raw FROM catalogue),
film_names AS (
    SELECT title_id, cast_raw, name, count(*) AS c
    FROM (SELECT title_id, cast_raw, unnest(string_split(cast_raw, ', ')) AS name FROM films WHERE cast_raw <> '')
    GROUP BY 1, 2, 3
),
pairs AS (
    SELECT f.title_id, f.cast_raw, n.cid, sum(least(f.c, n.c)) AS overlap
    FROM film_names f JOIN cat_names n USING (name) GROUP BY 1, 2, 3
),
allowed AS (
    SELECT p.title_id, p.cast_raw, p.overlap, c.title_id AS neighbour_id, c.rating
    FROM pairs p JOIN catalogue c USING (cid) WHERE c.title_id <> p.title_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY title_id, cast_raw ORDER BY overlap DESC, neighbour_id, rating) AS rn
    FROM allowed
)
SELECT title_id, cast_raw, CAST(rn AS INTEGER) AS rank, neighbour_id, CAST(overlap AS INTEGER) AS overlap,
       CAST(rating AS DOUBLE) AS neighbour_rating
FROM ranked WHERE rn <= 10
