-- Brute-force leave-one-out accuracy per genre of the predicted film.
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
detail AS (
    SELECT c.title_id, c.rating, CAST(t.s AS DOUBLE) / CAST(t.n AS DOUBLE) AS prediction, t.n, t.s
    FROM catalogue c LEFT JOIN top t ON t.qid = c.cid
),
genres AS (
    SELECT DISTINCT title_id, trim(g) AS genre FROM (
        SELECT title_id, unnest(string_split(genre, ',')) AS g FROM movies
        WHERE contains(country, 'USA') AND regexp_full_match(trim(year_raw), '[0-9]{4}')
          AND TRY_CAST(trim(year_raw) AS INTEGER) >= 2000)
    WHERE trim(g) <> ''
)
SELECT g.genre, CAST(count(*) AS BIGINT) AS n_input, CAST(count(d.n) AS BIGINT) AS n_predicted,
       CAST(count(*) FILTER (WHERE abs(d.rating * d.n - d.s) <= d.n) AS BIGINT) AS n_within,
       CAST(count(*) FILTER (WHERE abs(d.rating * d.n - d.s) <= d.n) AS DOUBLE) / CAST(count(d.n) AS DOUBLE) AS share_within,
       sqrt(avg((CAST(d.rating AS DOUBLE) - d.prediction) ^ 2)) AS rmse
FROM detail d JOIN genres g ON g.title_id = d.title_id
GROUP BY g.genre
