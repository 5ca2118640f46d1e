-- Listing rows with a parsable dollar budget.
SELECT title_id, TRY_CAST(trim(replace(budget_raw, '$', '')) AS DECIMAL(18,2)) AS budget FROM movies
WHERE contains(budget_raw, '$') AND TRY_CAST(trim(replace(budget_raw, '$', '')) AS DECIMAL(18,2)) IS NOT NULL
