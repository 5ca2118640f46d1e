-- Budget line fitted on titles not ending in 0 or 1, errors on both sets.
WITH films AS (
    SELECT title_id,
           CASE WHEN contains(budget_raw, '$') THEN TRY_CAST(trim(replace(budget_raw, '$', '')) AS DECIMAL(18,2)) END AS amount
    FROM movies
    WHERE contains(country, 'USA') AND regexp_full_match(trim(year_raw), '[0-9]{4}')
      AND TRY_CAST(trim(year_raw) AS INTEGER) >= 2000
),
rated AS (SELECT title_id, TRY_CAST(trim(rating) AS DECIMAL(3,1)) AS y FROM ratings),
pairs AS (
    SELECT CAST(f.amount AS DOUBLE) AS x, CAST(r.y AS DOUBLE) AS y, regexp_matches(f.title_id, '[01]$') AS is_test
    FROM films f JOIN rated r ON r.title_id = f.title_id
    WHERE f.amount IS NOT NULL AND r.y IS NOT NULL
),
line AS (SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM pairs WHERE NOT is_test)
SELECT CAST(count(*) FILTER (WHERE NOT is_test) AS BIGINT) AS n_train,
       CAST(count(*) FILTER (WHERE is_test) AS BIGINT) AS n_test,
       any_value(l.slope) AS slope, any_value(l.intercept) AS intercept,
       sqrt(avg((l.slope * x + l.intercept - y) ^ 2) FILTER (WHERE NOT is_test)) AS train_rmse,
       sqrt(avg((l.slope * x + l.intercept - y) ^ 2) FILTER (WHERE is_test)) AS test_rmse
FROM pairs, line l
