-- (title_id, budget) of recent US films with a dollar budget.
SELECT * FROM (
    SELECT trim(title_id) AS title_id,
           CASE WHEN contains(budget_raw, '$') THEN TRY_CAST(trim(replace(budget_raw, '$', '')) AS DECIMAL(18,2)) END AS budget
    FROM movies WHERE contains(country, 'USA') AND regexp_full_match(trim(year_raw), '[0-9]{4}') AND TRY_CAST(trim(year_raw) AS INTEGER) >= 2000)
WHERE budget IS NOT NULL
