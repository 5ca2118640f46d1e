-- Agreement of audience score and user rating per decade.
WITH f AS (
    SELECT title_id, TRY_CAST(trim(year_raw) AS INTEGER) AS year, TRY_CAST(trim(score) AS DECIMAL(3,1)) AS score
    FROM movies WHERE regexp_full_match(trim(year_raw), '[0-9]{4}')
),
p AS (
    SELECT CAST(f.year - f.year % 10 AS INTEGER) AS decade, f.score, TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) AS rating
    FROM f JOIN ratings r ON r.title_id = f.title_id
    WHERE f.score IS NOT NULL AND TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) IS NOT NULL
)
SELECT decade, CAST(count(*) AS BIGINT) AS n,
       CAST(sum(score - rating) AS DOUBLE) / count(*) AS mean_diff,
       CAST(sum(abs(score - rating)) AS DOUBLE) / count(*) AS mean_abs_diff,
       CASE WHEN count(*) >= 2 AND stddev_pop(CAST(score AS DOUBLE)) > 0 AND stddev_pop(CAST(rating AS DOUBLE)) > 0
            THEN corr(CAST(score AS DOUBLE), CAST(rating AS DOUBLE)) END AS correlation
FROM p GROUP BY decade
