-- Brute-force leave-one-out backtest on the first 100 catalogue rows by title id, then rating.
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
