-- Count, sums and means of the budget model's budgets and ratings.
WITH p AS (
    SELECT TRY_CAST(trim(replace(m.budget_raw, '$', '')) AS DECIMAL(18,2)) AS x, TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) AS y
    FROM movies m JOIN ratings r ON r.title_id = m.title_id
    WHERE contains(country, 'USA') AND regexp_full_match(trim(year_raw), '[0-9]{4}') AND TRY_CAST(trim(year_raw) AS INTEGER) >= 2000 AND contains(budget_raw, '$')
)
SELECT CAST(count(*) AS BIGINT) AS n, sum(x) AS sum_budget, sum(y) AS sum_rating,
       CAST(sum(x) AS DOUBLE) / count(*) AS mean_budget, CAST(sum(y) AS DOUBLE) / count(*) AS mean_rating
FROM p WHERE x IS NOT NULL AND y IS NOT NULL
