-- Every title once; a column keeps its value if the title's rows give only one.
WITH said AS (
    SELECT title_id, list(DISTINCT title) FILTER (WHERE title IS NOT NULL) AS title,
           list(DISTINCT TRY_CAST(trim(year_raw) AS INTEGER)) FILTER (WHERE regexp_full_match(trim(year_raw), '[0-9]{4}')) AS year,
           list(DISTINCT genre) FILTER (WHERE genre IS NOT NULL) AS genre, list(DISTINCT country) FILTER (WHERE country IS NOT NULL) AS country,
           list(DISTINCT cast_raw) FILTER (WHERE cast_raw IS NOT NULL) AS cast_raw,
           list(DISTINCT TRY_CAST(trim(score) AS DECIMAL(3,1))) FILTER (WHERE TRY_CAST(trim(score) AS DECIMAL(3,1)) IS NOT NULL) AS score
    FROM movies GROUP BY title_id
),
rated AS (
    SELECT title_id, list(DISTINCT TRY_CAST(trim(rating) AS DECIMAL(3,1))) AS rating FROM ratings
    WHERE TRY_CAST(trim(rating) AS DECIMAL(3,1)) IS NOT NULL GROUP BY title_id
),
credited AS (
    SELECT title_id, count(DISTINCT person_id) AS n FROM credits
    WHERE person_id LIKE 'nm%' AND person_id IN (SELECT person_id FROM people) GROUP BY title_id
)
SELECT s.title_id, CASE WHEN len(title) = 1 THEN title[1] END AS title, CASE WHEN len(year) = 1 THEN year[1] END AS year,
       CASE WHEN len(genre) = 1 THEN genre[1] END AS genre, CASE WHEN len(country) = 1 THEN country[1] END AS country,
       CASE WHEN len(cast_raw) = 1 THEN cast_raw[1] END AS cast_raw, CASE WHEN len(score) = 1 THEN score[1] END AS score,
       CASE WHEN len(rating) = 1 THEN rating[1] END AS rating, coalesce(c.n, 0) AS n_people,
       list_filter([CASE WHEN len(title) > 1 THEN 'title' END, CASE WHEN len(year) > 1 THEN 'year' END,
                    CASE WHEN len(genre) > 1 THEN 'genre' END, CASE WHEN len(country) > 1 THEN 'country' END,
                    CASE WHEN len(cast_raw) > 1 THEN 'cast_raw' END, CASE WHEN len(score) > 1 THEN 'score' END,
                    CASE WHEN len(rating) > 1 THEN 'rating' END], lambda x: x IS NOT NULL) AS conflicts
FROM said s LEFT JOIN rated r USING (title_id) LEFT JOIN credited c USING (title_id)
