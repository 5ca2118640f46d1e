-- The typed ratings table: every row, malformed values as NULL.
SELECT title_id, TRY_CAST(trim(rating) AS DECIMAL(3,1)) AS rating, TRY_CAST(trim(total_votes) AS BIGINT) AS total_votes
FROM ratings
