-- Title ids listed more than once, with row and distinct-version counts.
SELECT 'movies' AS source, title_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM movies m2 WHERE m2.title_id = m.title_id)) AS BIGINT) AS n_versions
FROM movies m GROUP BY title_id HAVING count(*) > 1
UNION ALL
SELECT 'ratings', title_id, CAST(count(*) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM ratings r2 WHERE r2.title_id = r.title_id)) AS BIGINT)
FROM ratings r GROUP BY title_id HAVING count(*) > 1
