-- US listing rows paired with each parsable rating of the title.
SELECT m.title_id, TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) AS rating
FROM movies m JOIN ratings r ON r.title_id = m.title_id
WHERE contains(m.country, 'USA') AND TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) IS NOT NULL
