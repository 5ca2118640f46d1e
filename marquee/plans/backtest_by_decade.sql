-- Brute-force leave-one-out backtest over rated US films of all years, per decade.
WITH catalogue AS (
    SELECT row_number() OVER () AS cid, m.title_id, m.cast_raw, TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) AS rating,
           CAST(trim(m.year_raw) AS INTEGER) // 10 * 10 AS decade
    FROM (SELECT * FROM movies WHERE contains(country, 'USA') AND regexp_full_match(trim(year_raw), '[0-9]{4}')) m
    JOIN ratings r ON r.title_id = m.title_id
    WHERE TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) IS NOT NULL
),
cat_names AS (
    SELECT cid, name, count(*) AS c
    FROM (SELECT cid, unnest(string_split(cast_raw, ', ')) AS name FROM catalogue WHERE cast_raw <> '') GROUP BY cid, name
),
pairs AS (SELECT a.cid AS qid, b.cid, sum(least(a.c, b.c)) AS overlap FROM cat_names a JOIN cat_names b USING (name) GROUP BY 1, 2),
ranked AS (
    SELECT p.qid, c.rating FROM pairs p JOIN catalogue c ON c.cid = p.cid JOIN catalogue q ON q.cid = p.qid
    WHERE c.title_id <> q.title_id
    QUALIFY row_number() OVER (PARTITION BY p.qid ORDER BY p.overlap DESC, c.title_id, c.rating) <= 10
),
top AS (SELECT qid, sum(rating) AS s, count(*) AS n FROM ranked GROUP BY qid)
SELECT decade, count(*) AS n_input, count(n) AS n_predicted, count(*) FILTER (WHERE abs(rating * n - s) <= n) AS n_within,
       CAST(count(*) FILTER (WHERE abs(rating * n - s) <= n) AS DOUBLE) / nullif(count(n), 0) AS share_within,
       sqrt(avg(pow(CAST(rating AS DOUBLE) - CAST(s AS DOUBLE) / n, 2))) AS rmse
FROM catalogue LEFT JOIN top ON qid = cid GROUP BY decade
