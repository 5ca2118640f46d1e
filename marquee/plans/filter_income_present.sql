-- Income-model training rows: rated recent US films with a dollar budget and an income.
SELECT m.title_id, TRY_CAST(trim(replace(m.income_raw, '$', '')) AS DECIMAL(18,2)) AS income,
       TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) AS rating
FROM movies m JOIN ratings r ON r.title_id = m.title_id
WHERE contains(country, 'USA') AND regexp_full_match(trim(year_raw), '[0-9]{4}') AND TRY_CAST(trim(year_raw) AS INTEGER) >= 2000 AND contains(budget_raw, '$')
  AND TRY_CAST(trim(replace(m.income_raw, '$', '')) AS DECIMAL(18,2)) IS NOT NULL
  AND TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) IS NOT NULL
