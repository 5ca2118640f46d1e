-- Acting credits whose person's name is missing from every cast text of the title.
WITH acting AS (SELECT DISTINCT title_id, person_id FROM credits WHERE category IN ('actor', 'actress')),
named AS (
    SELECT a.title_id, a.person_id, p.name FROM acting a JOIN people p ON p.person_id = a.person_id
    WHERE starts_with(p.person_id, 'nm') AND a.title_id IN (SELECT title_id FROM movies)
),
billed AS (SELECT DISTINCT title_id, unnest(string_split(cast_raw, ', ')) AS name FROM movies WHERE cast_raw <> '')
SELECT n.title_id, n.person_id, n.name FROM named n
WHERE NOT EXISTS (SELECT 1 FROM billed b WHERE b.title_id = n.title_id AND b.name = n.name)
