-- Distinct titles under every value of decade, genre and country, and under NULL for any.
WITH decades AS (
    SELECT DISTINCT title_id, TRY_CAST(trim(year_raw) AS INTEGER) // 10 * 10 AS decade FROM movies WHERE regexp_full_match(trim(year_raw), '[0-9]{4}')
    UNION SELECT title_id, NULL FROM movies
),
genres AS (
    SELECT title_id, trim(g) AS genre FROM (SELECT title_id, unnest(string_split(genre, ',')) AS g FROM movies) WHERE trim(g) <> ''
    UNION SELECT title_id, NULL FROM movies
),
countries AS (
    SELECT title_id, trim(c) AS country FROM (SELECT title_id, unnest(string_split(country, ',')) AS c FROM movies) WHERE trim(c) <> ''
    UNION SELECT title_id, NULL FROM movies
),
rated AS (
    SELECT title_id, avg(DISTINCT CAST(TRY_CAST(trim(rating) AS DECIMAL(3,1)) AS DOUBLE)) AS rating FROM ratings GROUP BY title_id
),
money AS (
    SELECT title_id,
           avg(DISTINCT CAST(TRY_CAST(trim(replace(budget_raw, '$', '')) AS DECIMAL(18,2)) AS DOUBLE)) FILTER (WHERE contains(budget_raw, '$')) AS budget,
           avg(DISTINCT CAST(TRY_CAST(trim(replace(income_raw, '$', '')) AS DECIMAL(18,2)) AS DOUBLE)) FILTER (WHERE contains(income_raw, '$')) AS income
    FROM movies GROUP BY title_id
)
SELECT decade, genre, country, count(*) AS n_films, avg(rating) AS mean_rating, avg(budget) AS mean_budget, avg(income) AS mean_income
FROM decades JOIN genres USING (title_id) JOIN countries USING (title_id) JOIN money USING (title_id) LEFT JOIN rated USING (title_id)
GROUP BY decade, genre, country
