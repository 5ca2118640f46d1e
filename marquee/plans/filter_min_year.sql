-- Listing rows from 2000 on.
SELECT title_id, TRY_CAST(trim(year_raw) AS INTEGER) AS year FROM movies
WHERE regexp_full_match(trim(year_raw), '[0-9]{4}') AND TRY_CAST(trim(year_raw) AS INTEGER) >= 2000
