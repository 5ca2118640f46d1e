-- Recent US films with a dollar budget and their score band.
SELECT score, budget, CASE WHEN score >= 8 THEN 1 WHEN score >= 6 THEN 2 WHEN score >= 4 THEN 3 ELSE 4 END AS band_order
FROM (
    SELECT TRY_CAST(trim(score) AS DECIMAL(3,1)) AS score,
           CASE WHEN contains(budget_raw, '$') THEN TRY_CAST(trim(replace(budget_raw, '$', '')) AS DECIMAL(18,2)) END AS budget
    FROM movies WHERE contains(country, 'USA') AND regexp_full_match(trim(year_raw), '[0-9]{4}') AND TRY_CAST(trim(year_raw) AS INTEGER) >= 2000)
WHERE score IS NOT NULL AND budget IS NOT NULL
