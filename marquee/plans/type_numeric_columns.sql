-- Year and score of every listing row, typed.
SELECT title_id, CASE WHEN regexp_full_match(trim(year_raw), '[0-9]{4}') THEN TRY_CAST(trim(year_raw) AS INTEGER) END AS year,
       TRY_CAST(trim(score) AS DECIMAL(3,1)) AS score
FROM movies
