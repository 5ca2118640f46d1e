-- Each title's latest valid update, or its greatest loaded rating and vote count when it has none.
WITH u AS (
    SELECT DISTINCT update_id, title_id, TRY_CAST(trim(rating) AS DECIMAL(3,1)) AS rating, total_votes, updated_at
    FROM rating_updates WHERE TRY_CAST(trim(rating) AS DECIMAL(38,18)) BETWEEN 1 AND 10
),
valid AS (SELECT * FROM u),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY updated_at DESC, update_id DESC) AS rn FROM valid)
    WHERE rn = 1
),
base AS (
    SELECT title_id, max(TRY_CAST(trim(rating) AS DECIMAL(3,1))) AS rating, max(TRY_CAST(trim(total_votes) AS BIGINT)) AS total_votes
    FROM ratings GROUP BY title_id
)
SELECT coalesce(l.title_id, b.title_id) AS title_id,
       CASE WHEN l.update_id IS NOT NULL THEN l.rating ELSE b.rating END AS rating,
       CASE WHEN l.update_id IS NOT NULL THEN l.total_votes ELSE b.total_votes END AS total_votes,
       l.updated_at, l.update_id
FROM latest l FULL JOIN base b ON b.title_id = l.title_id
