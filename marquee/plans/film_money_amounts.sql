-- Each money text split into the currency before the first digit and the amount after it.
WITH f AS (
    SELECT title_id, 'budget' AS field, budget_raw AS raw FROM movies
    UNION ALL SELECT title_id, 'usa_income', usa_income_raw FROM movies
    UNION ALL SELECT title_id, 'income', income_raw FROM movies
)
SELECT title_id, field, raw,
       nullif(trim(regexp_extract(raw, '^([^0-9]*)', 1)), '') AS currency,
       TRY_CAST(trim(replace(regexp_extract(raw, '^[^0-9]*(.*)$', 1), ',', '')) AS DECIMAL(18,2)) AS amount
FROM f WHERE raw IS NOT NULL
