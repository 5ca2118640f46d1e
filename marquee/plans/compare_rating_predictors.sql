-- Every row predicted from the rows of the other groups by four methods; only rows that all four predict count.
WITH films AS (
    SELECT title_id, cast_raw, budget_raw, income_raw FROM movies
    WHERE contains(country, 'USA') AND regexp_full_match(trim(year_raw), '[0-9]{4}') AND TRY_CAST(trim(year_raw) AS INTEGER) >= 2000
),
catalogue AS (
    SELECT row_number() OVER () AS cid, f.title_id, f.cast_raw, TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) AS rating,
           CASE right(f.title_id, 1) WHEN '0' THEN 0 WHEN '1' THEN 0 WHEN '2' THEN 1 WHEN '3' THEN 1 WHEN '4' THEN 2 WHEN '5' THEN 2
                WHEN '6' THEN 3 WHEN '7' THEN 3 ELSE 4 END AS fold,
           CASE WHEN contains(budget_raw, '$') THEN CAST(TRY_CAST(trim(replace(budget_raw, '$', '')) AS DECIMAL(18,2)) AS DOUBLE) END AS budget,
           CASE WHEN contains(budget_raw, '$') THEN CAST(TRY_CAST(trim(replace(income_raw, '$', '')) AS DECIMAL(18,2)) AS DOUBLE) END AS income
    FROM films f JOIN ratings r ON r.title_id = f.title_id WHERE TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) IS NOT NULL
),
models AS (
    SELECT f.fold, avg(CAST(rating AS DOUBLE)) AS mean,
           CASE WHEN min(budget) < max(budget) THEN regr_slope(CAST(rating AS DOUBLE), budget) END AS b_slope, regr_intercept(CAST(rating AS DOUBLE), budget) AS b_level,
           CASE WHEN min(income) < max(income) THEN regr_slope(CAST(rating AS DOUBLE), income) END AS i_slope, regr_intercept(CAST(rating AS DOUBLE), income) AS i_level
    FROM range(5) f(fold) JOIN catalogue c ON c.fold <> f.fold GROUP BY f.fold
),
cat_names AS (
    SELECT cid, fold, name, count(*) AS c
    FROM (SELECT cid, fold, unnest(string_split(cast_raw, ', ')) AS name FROM catalogue WHERE cast_raw <> '') GROUP BY cid, fold, name
),
pairs AS (
    SELECT a.cid AS qid, b.cid, sum(least(a.c, b.c)) AS overlap FROM cat_names a JOIN cat_names b ON a.name = b.name AND a.fold <> b.fold GROUP BY 1, 2
),
ranked AS (
    SELECT p.qid, c.rating FROM pairs p JOIN catalogue c ON c.cid = p.cid
    QUALIFY row_number() OVER (PARTITION BY p.qid ORDER BY p.overlap DESC, c.title_id, c.rating) <= 10
),
top AS (SELECT qid, sum(rating) AS s, count(*) AS k FROM ranked GROUP BY qid),
scored AS (
    SELECT c.rating, t.s, t.k, CAST(c.rating AS DOUBLE) AS y, m.b_slope * budget + b_level AS budget, m.i_slope * income + i_level AS income,
           CAST(t.s AS DOUBLE) / t.k AS cast_mean, m.mean
    FROM catalogue c JOIN models m USING (fold) JOIN top t ON t.qid = c.cid
    WHERE m.b_slope * budget + m.i_slope * income + m.mean IS NOT NULL
)
SELECT 'budget' AS method, count(*) AS n, sqrt(avg(pow(y - budget, 2))) AS rmse, avg(CAST(abs(y - budget) <= 1 AS INTEGER)) AS share_within FROM scored
UNION ALL SELECT 'income', count(*), sqrt(avg(pow(y - income, 2))), avg(CAST(abs(y - income) <= 1 AS INTEGER)) FROM scored
UNION ALL SELECT 'cast', count(*), sqrt(avg(pow(y - cast_mean, 2))), avg(CAST(abs(rating * k - s) <= k AS INTEGER)) FROM scored
UNION ALL SELECT 'mean', count(*), sqrt(avg(pow(y - mean, 2))), avg(CAST(abs(y - mean) <= 1 AS INTEGER)) FROM scored
