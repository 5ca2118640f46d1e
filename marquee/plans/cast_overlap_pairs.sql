-- Every (request, catalogue row) pair sharing at least one name, with its overlap.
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
q_names AS (
    SELECT request_id, name, count(*) AS c
    FROM (SELECT request_id, unnest(cast_names) AS name FROM cast_queries) WHERE name IS NOT NULL
    GROUP BY request_id, name
),
pairs AS (SELECT q.request_id, n.cid, sum(least(q.c, n.c)) AS overlap FROM q_names q JOIN cat_names n USING (name) GROUP BY 1, 2)
SELECT p.request_id, c.title_id, CAST(c.rating AS DOUBLE) AS rating, CAST(p.overlap AS INTEGER) AS overlap
FROM pairs p JOIN catalogue c USING (cid) JOIN cast_queries q USING (request_id)
WHERE q.exclude_id IS NULL OR c.title_id <> q.exclude_id
