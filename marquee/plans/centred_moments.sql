-- Count, means and centred sums of budget and rating over the budget regression's rows.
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
means AS (SELECT avg(x) AS mx, avg(y) AS my FROM pairs)
SELECT CAST(count(*) AS BIGINT) AS n, any_value(mx) AS mean_x, any_value(my) AS mean_y,
       sum((x - mx) * (y - my)) AS sxy, sum((x - mx) * (x - mx)) AS sxx, sum((y - my) * (y - my)) AS syy
FROM pairs, means
