-- Genre text of each US listing row of any year.
SELECT title_id, genre FROM movies WHERE contains(country, 'USA')
