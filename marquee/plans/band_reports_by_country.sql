-- Mean dollar budget per score band for each production country, films from 2000 on.
WITH films AS (
    SELECT country,
           TRY_CAST(trim(score) AS DECIMAL(3,1)) AS score,
           CASE WHEN contains(budget_raw, '$') THEN TRY_CAST(trim(replace(budget_raw, '$', '')) AS DECIMAL(18,2)) END AS amount
    FROM movies
    WHERE regexp_full_match(trim(year_raw), '[0-9]{4}') AND TRY_CAST(trim(year_raw) AS INTEGER) >= 2000
),
kept AS (SELECT row_number() OVER () AS rid, * FROM films WHERE score IS NOT NULL AND amount IS NOT NULL),
per_country AS (
    SELECT DISTINCT rid, trim(c) AS country FROM (SELECT rid, unnest(string_split(country, ',')) AS c FROM kept)
    WHERE trim(c) <> ''
),
banded AS (
    SELECT p.country, CASE WHEN k.score >= 8 THEN 1 WHEN k.score >= 6 THEN 2 WHEN k.score >= 4 THEN 3 ELSE 4 END AS band_order,
           k.amount
    FROM per_country p JOIN kept k USING (rid)
),
grid AS (SELECT DISTINCT country, unnest([1, 2, 3, 4]) AS band_order FROM banded)
SELECT g.country, g.band_order, CAST(count(x.amount) AS BIGINT) AS n_films,
       CAST(sum(x.amount) AS DOUBLE) / CAST(count(x.amount) AS DOUBLE) AS avg_budget
FROM grid g LEFT JOIN banded x ON x.country = g.country AND x.band_order = g.band_order
GROUP BY g.country, g.band_order
