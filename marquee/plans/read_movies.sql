-- The listing columns the analyses use, with the score typed.
SELECT title_id, year_raw, genre, country, cast_raw, TRY_CAST(trim(score) AS DECIMAL(3,1)) AS score, budget_raw, income_raw
FROM movies
