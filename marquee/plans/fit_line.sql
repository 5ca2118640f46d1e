-- Slope and intercept of the budget and income models.
WITH b AS (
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
    m AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my,
                 sum((x - (SELECT avg(x) FROM pairs)) * (y - (SELECT avg(y) FROM pairs))) AS sxy,
                 sum((x - (SELECT avg(x) FROM pairs)) * (x - (SELECT avg(x) FROM pairs))) AS sxx
          FROM pairs),
    line AS (SELECT n, mx, my, CASE WHEN sxx > 0 THEN sxy / sxx END AS slope FROM m)
    SELECT CAST(n AS BIGINT) AS n, slope, my - slope * mx AS intercept,
           sqrt((SELECT avg((l.slope * p.x + (l.my - l.slope * l.mx) - p.y) ^ 2) FROM pairs p, line l)) AS rmse,
           my - slope * my AS legacy_intercept,
           CASE WHEN slope * (mx - my) >= 0 THEN sqrt(slope * (mx - my)) END AS legacy_error
    FROM line
),
i AS (
    WITH films AS (
        SELECT title_id,
               TRY_CAST(trim(replace(income_raw, '$', '')) AS DECIMAL(18,2)) AS amount
        FROM movies
        WHERE contains(country, 'USA') AND contains(budget_raw, '$') AND regexp_full_match(trim(year_raw), '[0-9]{4}')
          AND TRY_CAST(trim(year_raw) AS INTEGER) >= 2000
    ),
    rated AS (SELECT title_id, TRY_CAST(trim(rating) AS DECIMAL(3,1)) AS y FROM ratings),
    pairs AS (
        SELECT CAST(f.amount AS DOUBLE) AS x, CAST(r.y AS DOUBLE) AS y
        FROM films f JOIN rated r ON r.title_id = f.title_id
        WHERE f.amount IS NOT NULL AND r.y IS NOT NULL
    ),
    m AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my,
                 sum((x - (SELECT avg(x) FROM pairs)) * (y - (SELECT avg(y) FROM pairs))) AS sxy,
                 sum((x - (SELECT avg(x) FROM pairs)) * (x - (SELECT avg(x) FROM pairs))) AS sxx
          FROM pairs),
    line AS (SELECT n, mx, my, CASE WHEN sxx > 0 THEN sxy / sxx END AS slope FROM m)
    SELECT CAST(n AS BIGINT) AS n, slope, my - slope * mx AS intercept,
           sqrt((SELECT avg((l.slope * p.x + (l.my - l.slope * l.mx) - p.y) ^ 2) FROM pairs p, line l)) AS rmse,
           my - slope * my AS legacy_intercept,
           CASE WHEN slope * (mx - my) >= 0 THEN sqrt(slope * (mx - my)) END AS legacy_error
    FROM line
)
SELECT 'budget' AS model, n, slope, intercept, legacy_intercept FROM b
UNION ALL
SELECT 'income', n, slope, intercept, legacy_intercept FROM i
