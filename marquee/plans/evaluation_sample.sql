-- The first 100 catalogue rows by title id, then rating.
SELECT m.title_id, TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) AS rating, m.cast_raw
FROM movies m JOIN ratings r ON r.title_id = m.title_id
WHERE contains(country, 'USA') AND regexp_full_match(trim(year_raw), '[0-9]{4}') AND TRY_CAST(trim(year_raw) AS INTEGER) >= 2000 AND TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) IS NOT NULL
ORDER BY 1, 2, 3 LIMIT 100
