-- Every ratings row with its rating typed.
SELECT title_id, TRY_CAST(trim(rating) AS DECIMAL(3,1)) AS rating FROM ratings
