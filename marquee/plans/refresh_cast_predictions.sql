-- Every request against the catalogue before and after the rating-change feed, by brute force.
WITH listed AS (
    SELECT title_id, cast_raw FROM movies
    WHERE contains(country, 'USA') AND regexp_full_match(trim(year_raw), '[0-9]{4}') AND TRY_CAST(trim(year_raw) AS INTEGER) >= 2000
),
loaded AS (
    SELECT title_id, TRY_CAST(trim(rating) AS DECIMAL(3,1)) AS rating FROM ratings
    WHERE TRY_CAST(trim(rating) AS DECIMAL(3,1)) IS NOT NULL
),
latest AS (
    SELECT title_id, TRY_CAST(trim(rating) AS DECIMAL(3,1)) AS rating FROM rating_updates
    WHERE TRY_CAST(trim(rating) AS DECIMAL(38,18)) BETWEEN 1 AND 10
    QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY updated_at DESC, update_id DESC) = 1
),
films AS (
    SELECT 'old' AS state, l.title_id, l.cast_raw, r.rating FROM listed l JOIN loaded r USING (title_id)
    UNION ALL
    SELECT 'new', l.title_id, l.cast_raw, r.rating FROM listed l JOIN loaded r USING (title_id)
    WHERE l.title_id NOT IN (SELECT title_id FROM latest)
    UNION ALL
    SELECT 'new', l.title_id, l.cast_raw, u.rating FROM listed l JOIN latest u USING (title_id)
),
catalogue AS (SELECT row_number() OVER () AS cid, * FROM films),
cat_names AS (
    SELECT cid, name, count(*) AS c
    FROM (SELECT cid, unnest(string_split(cast_raw, ', ')) AS name FROM catalogue WHERE cast_raw <> '') GROUP BY cid, name
),
q_names AS (
    SELECT request_id, name, count(*) AS c
    FROM (SELECT request_id, unnest(cast_names) AS name FROM cast_queries) WHERE name IS NOT NULL GROUP BY request_id, name
),
pairs AS (SELECT q.request_id, n.cid, sum(least(q.c, n.c)) AS overlap FROM q_names q JOIN cat_names n USING (name) GROUP BY 1, 2),
ranked AS (
    SELECT p.request_id, c.state, c.rating FROM pairs p JOIN catalogue c USING (cid) JOIN cast_queries q USING (request_id)
    WHERE q.exclude_id IS NULL OR c.title_id <> q.exclude_id
    QUALIFY row_number() OVER (PARTITION BY p.request_id, c.state ORDER BY p.overlap DESC, c.title_id, c.rating) <= 10
),
means AS (SELECT request_id, state, CAST(sum(rating) AS DOUBLE) / count(*) AS prediction FROM ranked GROUP BY 1, 2)
SELECT q.request_id, o.prediction AS old_prediction, n.prediction AS new_prediction
FROM cast_queries q
LEFT JOIN means o ON o.request_id = q.request_id AND o.state = 'old'
LEFT JOIN means n ON n.request_id = q.request_id AND n.state = 'new'
