-- Names held by several person records, with the number of films whose cast lists them.
WITH ids AS (
    SELECT name, count(DISTINCT person_id) AS n_ids FROM people
    WHERE length(person_id) > 2 AND starts_with(person_id, 'nm') GROUP BY name HAVING count(DISTINCT person_id) >= 2
),
billed AS (
    SELECT DISTINCT title_id, unnest(string_split(cast_raw, ', ')) AS name FROM movies WHERE cast_raw <> ''
)
SELECT i.name, CAST(i.n_ids AS BIGINT) AS n_ids, CAST(count(DISTINCT b.title_id) AS BIGINT) AS n_films
FROM ids i LEFT JOIN billed b USING (name) GROUP BY i.name, i.n_ids
