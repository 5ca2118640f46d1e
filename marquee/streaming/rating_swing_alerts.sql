-- Valid updates whose rating differs by a point or more from an earlier one of their title within seven days.
WITH valid AS (
    SELECT DISTINCT update_id, title_id, updated_at, TRY_CAST(trim(rating) AS DECIMAL(3,1)) AS rating FROM rating_updates
    WHERE TRY_CAST(trim(rating) AS DECIMAL(38,18)) BETWEEN 1 AND 10
)
SELECT u.update_id, u.title_id, u.updated_at, u.rating, min(e.rating) AS lowest, max(e.rating) AS highest
FROM valid u JOIN valid e ON e.title_id = u.title_id AND e.updated_at >= u.updated_at - INTERVAL 7 DAY
    AND (e.updated_at < u.updated_at OR (e.updated_at = u.updated_at AND e.update_id < u.update_id))
GROUP BY ALL HAVING max(abs(u.rating - e.rating)) >= 1
