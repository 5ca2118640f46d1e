-- A least-squares line of rating on dollar budget per decade of US films.
WITH films AS (
    SELECT title_id, TRY_CAST(trim(year_raw) AS INTEGER) AS year,
           CASE WHEN contains(budget_raw, '$') THEN TRY_CAST(trim(replace(budget_raw, '$', '')) AS DECIMAL(18,2)) END AS amount
    FROM movies
    WHERE contains(country, 'USA') AND regexp_full_match(trim(year_raw), '[0-9]{4}')
),
rated AS (SELECT title_id, TRY_CAST(trim(rating) AS DECIMAL(3,1)) AS y FROM ratings),
pairs AS (
    SELECT CAST(f.year - f.year % 10 AS INTEGER) AS decade, CAST(f.amount AS DOUBLE) AS x, CAST(r.y AS DOUBLE) AS y
    FROM films f JOIN rated r ON r.title_id = f.title_id
    WHERE f.amount IS NOT NULL AND r.y IS NOT NULL
),
line AS (SELECT decade, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
                regr_sxx(y, x) AS sxx FROM pairs GROUP BY decade)
SELECT l.decade, CAST(l.n AS BIGINT) AS n,
       CASE WHEN l.sxx > 0 THEN l.slope END AS slope, CASE WHEN l.sxx > 0 THEN l.intercept END AS intercept,
       CASE WHEN l.sxx > 0 THEN sqrt(avg((l.slope * p.x + l.intercept - p.y) ^ 2)) END AS rmse
FROM line l JOIN pairs p ON p.decade = l.decade
GROUP BY l.decade, l.n, l.slope, l.intercept, l.sxx
