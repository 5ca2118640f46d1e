-- Periods of equal ratings: the loaded rating, then the valid updates of each title by time.
WITH events AS (
    SELECT title_id, NULL AS updated_at, max(TRY_CAST(trim(rating) AS DECIMAL(3,1))) AS rating FROM ratings
    GROUP BY title_id HAVING max(TRY_CAST(trim(rating) AS DECIMAL(3,1))) IS NOT NULL
    UNION ALL
    SELECT title_id, updated_at, TRY_CAST(trim(rating) AS DECIMAL(3,1)) FROM rating_updates
    WHERE TRY_CAST(trim(rating) AS DECIMAL(38,18)) BETWEEN 1 AND 10
    QUALIFY row_number() OVER (PARTITION BY title_id, updated_at ORDER BY update_id DESC) = 1
),
changes AS (
    SELECT * FROM events
    QUALIFY rating IS DISTINCT FROM lag(rating) OVER (PARTITION BY title_id ORDER BY updated_at NULLS FIRST)
)
SELECT title_id, CAST(row_number() OVER w AS INTEGER) AS period, rating, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY title_id ORDER BY updated_at NULLS FIRST)
