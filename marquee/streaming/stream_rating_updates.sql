-- Each title's latest valid update and its number of distinct valid updates.
WITH valid AS (
    SELECT DISTINCT update_id, title_id, TRY_CAST(trim(rating) AS DECIMAL(3,1)) AS rating, total_votes, updated_at
    FROM rating_updates WHERE TRY_CAST(trim(rating) AS DECIMAL(38,18)) BETWEEN 1 AND 10
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY updated_at DESC, update_id DESC) AS rn,
           count(*) OVER (PARTITION BY title_id) AS n_updates
    FROM valid
)
SELECT title_id, rating, total_votes, updated_at, update_id, CAST(n_updates AS BIGINT) AS n_updates
FROM ranked WHERE rn = 1
