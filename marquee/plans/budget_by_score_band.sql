-- Mean dollar budget of recent US films per audience-score band, empty bands included.
WITH films AS (
    SELECT TRY_CAST(trim(score) AS DECIMAL(3,1)) AS score,
           CASE WHEN contains(budget_raw, '$') THEN TRY_CAST(trim(replace(budget_raw, '$', '')) AS DECIMAL(18,2)) END AS amount
    FROM movies
    WHERE contains(country, 'USA')
      AND regexp_full_match(trim(year_raw), '[0-9]{4}')
      AND TRY_CAST(trim(year_raw) AS INTEGER) >= 2000
),
banded AS (
    SELECT CASE WHEN score >= 8 THEN 1 WHEN score >= 6 THEN 2 WHEN score >= 4 THEN 3 ELSE 4 END AS band_order, amount
    FROM films WHERE score IS NOT NULL AND amount IS NOT NULL
),
bands(band_order, band) AS (VALUES (1, 'score >= 8'), (2, '6 <= score < 8'), (3, '4 <= score < 6'), (4, 'score < 4'))
SELECT b.band_order, b.band, CAST(count(x.amount) AS BIGINT) AS n_films,
       CAST(sum(x.amount) AS DOUBLE) / CAST(count(x.amount) AS DOUBLE) AS avg_budget
FROM bands b LEFT JOIN banded x ON x.band_order = b.band_order
GROUP BY b.band_order, b.band
