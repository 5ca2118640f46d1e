-- The six main analyses as one long-form table of numbers.
WITH s1 AS (
    WITH us AS (SELECT title_id FROM movies WHERE contains(country, 'USA')),
    rated AS (SELECT title_id, TRY_CAST(trim(rating) AS DECIMAL(3,1)) AS rating FROM ratings),
    pairs AS (
        SELECT c.person_id, r.rating
        FROM us u JOIN rated r ON r.title_id = u.title_id JOIN credits c ON c.title_id = u.title_id
        WHERE r.rating IS NOT NULL
    ),
    stats AS (SELECT person_id, CAST(sum(rating) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_rating,
                     CAST(count(*) AS BIGINT) AS n_credits FROM pairs GROUP BY person_id),
    names AS (SELECT person_id, name FROM people WHERE length(person_id) > 2 AND starts_with(person_id, 'nm'))
    SELECT s.person_id, n.name, s.avg_rating, s.n_credits FROM stats s JOIN names n USING (person_id)
    ORDER BY s.avg_rating DESC, s.person_id LIMIT 10
),
s2 AS (
    WITH catalogue AS (
        SELECT row_number() OVER () AS cid, m.title_id, m.cast_raw, TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) AS rating
        FROM movies m JOIN ratings r ON r.title_id = m.title_id
        WHERE contains(m.country, 'USA') AND regexp_full_match(trim(m.year_raw), '[0-9]{4}')
          AND TRY_CAST(trim(m.year_raw) AS INTEGER) >= 2000 AND TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) IS NOT NULL
    ),
    cat_names AS (
        SELECT cid, name, count(*) AS c
        FROM (SELECT cid, unnest(string_split(cast_raw, ', ')) AS name FROM catalogue WHERE cast_raw <> '')
        GROUP BY cid, name
    ),
    pairs AS (
        SELECT a.cid AS qid, b.cid, sum(least(a.c, b.c)) AS overlap
        FROM cat_names a JOIN cat_names b USING (name) GROUP BY 1, 2
    ),
    allowed AS (
        SELECT p.qid, p.overlap, c.title_id, c.rating
        FROM pairs p JOIN catalogue c ON c.cid = p.cid JOIN catalogue q ON q.cid = p.qid
        WHERE c.title_id <> q.title_id
    ),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY overlap DESC, title_id, rating) AS rn FROM allowed),
    top AS (SELECT qid, sum(rating) AS s, count(*) AS n FROM ranked WHERE rn <= 10 GROUP BY qid),
    inputs AS (SELECT cid, rating FROM catalogue ORDER BY title_id, rating LIMIT 100),
    scored AS (SELECT i.cid, i.rating, t.s, t.n FROM inputs i LEFT JOIN top t ON t.qid = i.cid)
    SELECT CAST(count(*) AS BIGINT) AS n_input, CAST(count(n) AS BIGINT) AS n_predicted,
           CAST(count(*) FILTER (WHERE abs(rating * n - s) <= n) AS BIGINT) AS n_within,
           CAST(count(*) FILTER (WHERE abs(rating * n - s) <= n) AS DOUBLE) / CAST(count(n) AS DOUBLE) AS share_within
    FROM scored
),
s3 AS (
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
),
s4 AS (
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
),
s5 AS (
    WITH films AS (
        SELECT title_id,
               CASE WHEN contains(budget_raw, '$') THEN TRY_CAST(trim(replace(budget_raw, '$', '')) AS DECIMAL(18,2)) END AS amount
        FROM movies
        WHERE contains(country, 'USA') AND regexp_full_match(trim(year_raw), '[0-9]{4}')
          AND TRY_CAST(trim(year_raw) AS INTEGER) >= 2000
    ),
    rated AS (SELECT title_id, TRY_CAST(trim(rating) AS DECIMAL(3,1)) AS y FROM ratings),
    pairs AS (
        SELECT CAST(f.amount AS DOUBLE) AS x, CAST(r.y AS DOUBLE) AS y
        FROM films f JOIN rated r ON r.title_id = f.title_id
        WHERE f.amount IS NOT NULL AND r.y IS NOT NULL
    ),
    m AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my,
                 sum((x - (SELECT avg(x) FROM pairs)) * (y - (SELECT avg(y) FROM pairs))) AS sxy,
                 sum((x - (SELECT avg(x) FROM pairs)) * (x - (SELECT avg(x) FROM pairs))) AS sxx
          FROM pairs),
    line AS (SELECT n, mx, my, CASE WHEN sxx > 0 THEN sxy / sxx END AS slope FROM m)
    SELECT CAST(n AS BIGINT) AS n, slope, my - slope * mx AS intercept,
           sqrt((SELECT avg((l.slope * p.x + (l.my - l.slope * l.mx) - p.y) ^ 2) FROM pairs p, line l)) AS rmse,
           my - slope * my AS legacy_intercept,
           CASE WHEN slope * (mx - my) >= 0 THEN sqrt(slope * (mx - my)) END AS legacy_error
    FROM line
),
s6 AS (
    WITH films AS (
        SELECT title_id,
               TRY_CAST(trim(replace(income_raw, '$', '')) AS DECIMAL(18,2)) AS amount
        FROM movies
        WHERE contains(country, 'USA') AND contains(budget_raw, '$') AND regexp_full_match(trim(year_raw), '[0-9]{4}')
          AND TRY_CAST(trim(year_raw) AS INTEGER) >= 2000
    ),
    rated AS (SELECT title_id, TRY_CAST(trim(rating) AS DECIMAL(3,1)) AS y FROM ratings),
    pairs AS (
        SELECT CAST(f.amount AS DOUBLE) AS x, CAST(r.y AS DOUBLE) AS y
        FROM films f JOIN rated r ON r.title_id = f.title_id
        WHERE f.amount IS NOT NULL AND r.y IS NOT NULL
    ),
    m AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my,
                 sum((x - (SELECT avg(x) FROM pairs)) * (y - (SELECT avg(y) FROM pairs))) AS sxy,
                 sum((x - (SELECT avg(x) FROM pairs)) * (x - (SELECT avg(x) FROM pairs))) AS sxx
          FROM pairs),
    line AS (SELECT n, mx, my, CASE WHEN sxx > 0 THEN sxy / sxx END AS slope FROM m)
    SELECT CAST(n AS BIGINT) AS n, slope, my - slope * mx AS intercept,
           sqrt((SELECT avg((l.slope * p.x + (l.my - l.slope * l.mx) - p.y) ^ 2) FROM pairs p, line l)) AS rmse,
           my - slope * my AS legacy_intercept,
           CASE WHEN slope * (mx - my) >= 0 THEN sqrt(slope * (mx - my)) END AS legacy_error
    FROM line
)
SELECT 1 AS section_order, 'top_rated_people' AS section, CAST(person_id AS VARCHAR) AS item, 'avg_rating' AS metric, CAST(avg_rating AS DOUBLE) AS value FROM s1
UNION ALL
SELECT 1 AS section_order, 'top_rated_people' AS section, CAST(person_id AS VARCHAR) AS item, 'n_credits' AS metric, CAST(n_credits AS DOUBLE) AS value FROM s1
UNION ALL
SELECT 2 AS section_order, 'backtest_cast_prediction' AS section, CAST('all' AS VARCHAR) AS item, 'n_input' AS metric, CAST(n_input AS DOUBLE) AS value FROM s2
UNION ALL
SELECT 2 AS section_order, 'backtest_cast_prediction' AS section, CAST('all' AS VARCHAR) AS item, 'n_predicted' AS metric, CAST(n_predicted AS DOUBLE) AS value FROM s2
UNION ALL
SELECT 2 AS section_order, 'backtest_cast_prediction' AS section, CAST('all' AS VARCHAR) AS item, 'n_within' AS metric, CAST(n_within AS DOUBLE) AS value FROM s2
UNION ALL
SELECT 2 AS section_order, 'backtest_cast_prediction' AS section, CAST('all' AS VARCHAR) AS item, 'share_within' AS metric, CAST(share_within AS DOUBLE) AS value FROM s2
UNION ALL
SELECT 3 AS section_order, 'budget_by_score_band' AS section, CAST(band_order AS VARCHAR) AS item, 'n_films' AS metric, CAST(n_films AS DOUBLE) AS value FROM s3
UNION ALL
SELECT 3 AS section_order, 'budget_by_score_band' AS section, CAST(band_order AS VARCHAR) AS item, 'avg_budget' AS metric, CAST(avg_budget AS DOUBLE) AS value FROM s3
UNION ALL
SELECT 4 AS section_order, 'score_by_income_band' AS section, CAST(band_order AS VARCHAR) AS item, 'n_films' AS metric, CAST(n_films AS DOUBLE) AS value FROM s4
UNION ALL
SELECT 4 AS section_order, 'score_by_income_band' AS section, CAST(band_order AS VARCHAR) AS item, 'avg_score' AS metric, CAST(avg_score AS DOUBLE) AS value FROM s4
UNION ALL
SELECT 5 AS section_order, 'rating_budget_regression' AS section, CAST('all' AS VARCHAR) AS item, 'n' AS metric, CAST(n AS DOUBLE) AS value FROM s5
UNION ALL
SELECT 5 AS section_order, 'rating_budget_regression' AS section, CAST('all' AS VARCHAR) AS item, 'slope' AS metric, CAST(slope AS DOUBLE) AS value FROM s5
UNION ALL
SELECT 5 AS section_order, 'rating_budget_regression' AS section, CAST('all' AS VARCHAR) AS item, 'intercept' AS metric, CAST(intercept AS DOUBLE) AS value FROM s5
UNION ALL
SELECT 5 AS section_order, 'rating_budget_regression' AS section, CAST('all' AS VARCHAR) AS item, 'rmse' AS metric, CAST(rmse AS DOUBLE) AS value FROM s5
UNION ALL
SELECT 5 AS section_order, 'rating_budget_regression' AS section, CAST('all' AS VARCHAR) AS item, 'legacy_intercept' AS metric, CAST(legacy_intercept AS DOUBLE) AS value FROM s5
UNION ALL
SELECT 5 AS section_order, 'rating_budget_regression' AS section, CAST('all' AS VARCHAR) AS item, 'legacy_error' AS metric, CAST(legacy_error AS DOUBLE) AS value FROM s5
UNION ALL
SELECT 6 AS section_order, 'rating_income_regression' AS section, CAST('all' AS VARCHAR) AS item, 'n' AS metric, CAST(n AS DOUBLE) AS value FROM s6
UNION ALL
SELECT 6 AS section_order, 'rating_income_regression' AS section, CAST('all' AS VARCHAR) AS item, 'slope' AS metric, CAST(slope AS DOUBLE) AS value FROM s6
UNION ALL
SELECT 6 AS section_order, 'rating_income_regression' AS section, CAST('all' AS VARCHAR) AS item, 'intercept' AS metric, CAST(intercept AS DOUBLE) AS value FROM s6
UNION ALL
SELECT 6 AS section_order, 'rating_income_regression' AS section, CAST('all' AS VARCHAR) AS item, 'rmse' AS metric, CAST(rmse AS DOUBLE) AS value FROM s6
UNION ALL
SELECT 6 AS section_order, 'rating_income_regression' AS section, CAST('all' AS VARCHAR) AS item, 'legacy_intercept' AS metric, CAST(legacy_intercept AS DOUBLE) AS value FROM s6
UNION ALL
SELECT 6 AS section_order, 'rating_income_regression' AS section, CAST('all' AS VARCHAR) AS item, 'legacy_error' AS metric, CAST(legacy_error AS DOUBLE) AS value FROM s6
