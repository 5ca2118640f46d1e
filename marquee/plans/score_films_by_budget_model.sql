-- The budget model applied to every listing row with a dollar budget.
WITH films AS (
    SELECT title_id,
           CASE WHEN contains(budget_raw, '$') THEN TRY_CAST(trim(replace(budget_raw, '$', '')) AS DECIMAL(18,2)) END AS amount
    FROM movies
    WHERE contains(country, 'USA') AND regexp_full_match(trim(year_raw), '[0-9]{4}')
      AND TRY_CAST(trim(year_raw) AS INTEGER) >= 2000
),
rated AS (SELECT title_id, TRY_CAST(trim(rating) AS DECIMAL(3,1)) AS y FROM ratings),
pairs AS (
    SELECT CAST(f.amount AS DOUBLE) AS x, CAST(r.y AS DOUBLE) AS y
    FROM films f JOIN rated r ON r.title_id = f.title_id
    WHERE f.amount IS NOT NULL AND r.y IS NOT NULL
),
line AS (SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM pairs),
scored AS (
    SELECT title_id, CAST(TRY_CAST(trim(replace(budget_raw, '$', '')) AS DECIMAL(18,2)) AS DOUBLE) AS budget
    FROM movies WHERE contains(budget_raw, '$')
)
SELECT s.title_id, s.budget, l.slope * s.budget + l.intercept AS predicted_rating
FROM scored s, line l WHERE s.budget IS NOT NULL
