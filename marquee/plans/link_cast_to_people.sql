-- Billed names and the people rows they may mean; those credited on the title come before mere namesakes.
WITH films AS (SELECT DISTINCT title_id, cast_raw FROM movies WHERE cast_raw IS NOT NULL),
split AS (SELECT title_id, cast_raw, unnest(string_split(cast_raw, ', ')) AS part, generate_subscripts(string_split(cast_raw, ', '), 1) AS i FROM films),
parts AS (SELECT *, row_number() OVER (PARTITION BY title_id, cast_raw ORDER BY i) AS place FROM split WHERE part <> ''),
-- A name starts at a part that isn't 'Jr.' or comes first; the 'Jr.' parts after it belong to it.
starts AS (
    SELECT *, count(*) FILTER (WHERE place = 1 OR part <> 'Jr.') OVER (PARTITION BY title_id, cast_raw ORDER BY place) AS nth FROM parts
),
named AS (
    SELECT DISTINCT title_id, name
    FROM (SELECT title_id, string_agg(part, ', ' ORDER BY place) AS name FROM starts GROUP BY title_id, cast_raw, nth)
),
candidates AS (
    SELECT n.title_id, n.name, p.person_id,
           EXISTS (SELECT 1 FROM credits c WHERE c.title_id = n.title_id AND c.person_id = p.person_id) AS credited
    FROM named n JOIN (SELECT DISTINCT person_id, name FROM people WHERE person_id LIKE 'nm%') p USING (name)
),
counted AS (
    SELECT title_id, name, bool_or(credited) AS any_credited, count(*) FILTER (WHERE credited) AS n_credited, count(*) AS n_named,
           min(person_id) FILTER (WHERE credited) AS credited_id, min(person_id) AS named_id
    FROM candidates GROUP BY 1, 2
)
SELECT n.title_id, n.name,
       CASE WHEN any_credited AND n_credited = 1 THEN credited_id WHEN NOT any_credited AND n_named = 1 THEN named_id END AS person_id,
       CAST(coalesce(CASE WHEN any_credited THEN n_credited ELSE n_named END, 0) AS BIGINT) AS n_candidates,
       CASE WHEN any_credited THEN 'credit' WHEN n_named > 0 THEN 'name' END AS evidence
FROM named n LEFT JOIN counted c ON c.title_id = n.title_id AND c.name = n.name
