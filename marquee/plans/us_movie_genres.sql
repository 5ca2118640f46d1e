-- Genre text of each US listing row.
SELECT title_id, genre FROM movies WHERE contains(country, 'USA')
