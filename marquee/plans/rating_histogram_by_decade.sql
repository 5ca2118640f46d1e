-- Ratings in whole-point bins per release decade, titles with one parsable year only.
WITH y AS (
    SELECT title_id, max(year) AS year FROM (
        SELECT title_id, CASE WHEN regexp_full_match(trim(year_raw), '[0-9]{4}') THEN TRY_CAST(trim(year_raw) AS INTEGER) END AS year
        FROM movies)
    GROUP BY title_id HAVING count(DISTINCT year) = 1
),
p AS (
    SELECT CAST(y.year - y.year % 10 AS INTEGER) AS decade, TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) AS rating
    FROM y JOIN ratings r ON r.title_id = y.title_id
)
SELECT decade, CAST(floor(rating) AS INTEGER) AS bin, CAST(count(*) AS BIGINT) AS n
FROM p WHERE rating IS NOT NULL GROUP BY 1, 2
