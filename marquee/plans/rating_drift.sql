-- Titles whose latest valid update moved at least one point from their mean loaded rating.
WITH valid AS (
    SELECT DISTINCT update_id, title_id, TRY_CAST(trim(rating) AS DECIMAL(3,1)) AS rating, updated_at
    FROM rating_updates WHERE TRY_CAST(trim(rating) AS DECIMAL(38,18)) BETWEEN 1 AND 10
),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY updated_at DESC, update_id DESC) AS rn FROM valid)
    WHERE rn = 1
),
base AS (
    SELECT title_id, sum(r) AS s, count(*) AS n
    FROM (SELECT title_id, TRY_CAST(trim(rating) AS DECIMAL(3,1)) AS r FROM ratings) WHERE r IS NOT NULL GROUP BY title_id
)
SELECT b.title_id, CAST(b.s AS DOUBLE) / b.n AS base_rating, CAST(l.rating AS DOUBLE) AS latest_rating,
       CAST(l.rating AS DOUBLE) - CAST(b.s AS DOUBLE) / b.n AS drift, l.update_id
FROM base b JOIN latest l ON l.title_id = b.title_id
WHERE abs(l.rating * b.n - b.s) >= b.n
