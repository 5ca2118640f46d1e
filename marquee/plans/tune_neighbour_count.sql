-- Brute-force leave-one-out accuracy for neighbour counts 1 to 20.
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
ks AS (SELECT unnest(range(1, 21)) AS k),
per_k AS (
    SELECT k.k, r.qid, sum(r.rating) AS s, count(*) AS n
    FROM ks k JOIN ranked r ON r.rn <= k.k GROUP BY k.k, r.qid
),
scored AS (SELECT p.k, p.s, p.n, c.rating FROM per_k p JOIN catalogue c ON c.cid = p.qid)
SELECT CAST(k.k AS INTEGER) AS k, CAST(count(s.n) AS BIGINT) AS n_predicted,
       CAST(count(*) FILTER (WHERE abs(s.rating * s.n - s.s) <= s.n) AS BIGINT) AS n_within,
       CAST(count(*) FILTER (WHERE abs(s.rating * s.n - s.s) <= s.n) AS DOUBLE) / CAST(count(s.n) AS DOUBLE) AS share_within,
       sqrt(avg((CAST(s.rating AS DOUBLE) - CAST(s.s AS DOUBLE) / CAST(s.n AS DOUBLE)) ^ 2)) AS rmse
FROM ks k LEFT JOIN scored s ON s.k = k.k GROUP BY k.k
