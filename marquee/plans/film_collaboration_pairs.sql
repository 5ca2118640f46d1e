-- Unordered pairs of people credited together on at least three distinct titles.
WITH links AS (SELECT DISTINCT title_id, person_id FROM credits)
SELECT a.person_id AS person_a, b.person_id AS person_b, CAST(count(*) AS BIGINT) AS n_shared
FROM links a JOIN links b ON a.title_id = b.title_id AND a.person_id < b.person_id
GROUP BY 1, 2 HAVING count(*) >= 3
