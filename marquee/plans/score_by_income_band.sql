-- Mean audience score of recent US films per worldwide-income band, empty bands included.
WITH films AS (
    SELECT TRY_CAST(trim(score) AS DECIMAL(3,1)) AS score,
           CASE WHEN contains(income_raw, '$') THEN TRY_CAST(trim(replace(income_raw, '$', '')) AS DECIMAL(18,2)) END AS income
    FROM movies
    WHERE contains(country, 'USA')
      AND regexp_full_match(trim(year_raw), '[0-9]{4}')
      AND TRY_CAST(trim(year_raw) AS INTEGER) >= 2000
),
banded AS (
    SELECT CASE WHEN income >= 100000000 THEN 1 WHEN income >= 50000000 THEN 2 WHEN income >= 10000000 THEN 3
                WHEN income >= 500000 THEN 4 ELSE 5 END AS band_order, score
    FROM films WHERE score IS NOT NULL AND income IS NOT NULL
),
bands(band_order, band) AS (VALUES (1, 'income >= 100000000'), (2, '50000000 <= income < 100000000'),
    (3, '10000000 <= income < 50000000'), (4, '500000 <= income < 10000000'), (5, 'income < 500000'))
SELECT b.band_order, b.band, CAST(count(x.score) AS BIGINT) AS n_films,
       CAST(sum(x.score) AS DOUBLE) / CAST(count(x.score) AS DOUBLE) AS avg_score
FROM bands b LEFT JOIN banded x ON x.band_order = b.band_order
GROUP BY b.band_order, b.band
