-- Listing rows whose country names the US.
SELECT title_id, country FROM movies WHERE contains(country, 'USA')
