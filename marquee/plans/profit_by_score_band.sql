-- Mean dollar income minus budget and share of profitable films per score band.
WITH films AS (
    SELECT TRY_CAST(trim(score) AS DECIMAL(3,1)) AS score,
           CASE WHEN contains(budget_raw, '$') THEN TRY_CAST(trim(replace(budget_raw, '$', '')) AS DECIMAL(18,2)) END AS budget,
           CASE WHEN contains(income_raw, '$') THEN TRY_CAST(trim(replace(income_raw, '$', '')) AS DECIMAL(18,2)) END AS income
    FROM movies
    WHERE contains(country, 'USA')
      AND regexp_full_match(trim(year_raw), '[0-9]{4}')
      AND TRY_CAST(trim(year_raw) AS INTEGER) >= 2000
),
banded AS (
    SELECT CASE WHEN score >= 8 THEN 1 WHEN score >= 6 THEN 2 WHEN score >= 4 THEN 3 ELSE 4 END AS band_order,
           income - budget AS profit
    FROM films WHERE score IS NOT NULL AND budget IS NOT NULL AND income IS NOT NULL
),
bands(band_order) AS (VALUES (1), (2), (3), (4))
SELECT b.band_order, CAST(count(x.profit) AS BIGINT) AS n_films,
       CAST(sum(x.profit) AS DOUBLE) / CAST(count(x.profit) AS DOUBLE) AS avg_profit,
       CAST(count(x.profit) FILTER (WHERE x.profit > 0) AS DOUBLE) / CAST(count(x.profit) AS DOUBLE) AS share_profitable
FROM bands b LEFT JOIN banded x ON x.band_order = b.band_order
GROUP BY b.band_order
