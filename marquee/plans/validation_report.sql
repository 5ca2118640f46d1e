-- Missing and malformed values per checked column.
WITH valid_people AS (SELECT DISTINCT person_id FROM people WHERE length(person_id) > 2 AND starts_with(person_id, 'nm'))
SELECT 'movies' AS table_name, 'year_raw' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE year_raw IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE year_raw IS NOT NULL AND NOT regexp_full_match(trim(year_raw), '[0-9]{4}')) AS BIGINT) AS n_invalid
FROM movies
UNION ALL
SELECT 'movies', 'score', count(*), count(*) FILTER (WHERE score IS NULL),
       count(*) FILTER (WHERE score IS NOT NULL AND NOT coalesce(TRY_CAST(trim(score) AS DECIMAL(38,18)) BETWEEN 1 AND 10, false))
FROM movies
UNION ALL
SELECT 'movies', 'budget_raw', count(*), count(*) FILTER (WHERE budget_raw IS NULL),
       count(*) FILTER (WHERE budget_raw IS NOT NULL AND NOT (contains(budget_raw, '$')
           AND TRY_CAST(trim(replace(budget_raw, '$', '')) AS DECIMAL(18,2)) IS NOT NULL))
FROM movies
UNION ALL
SELECT 'movies', 'income_raw', count(*), count(*) FILTER (WHERE income_raw IS NULL),
       count(*) FILTER (WHERE income_raw IS NOT NULL AND NOT (contains(income_raw, '$')
           AND TRY_CAST(trim(replace(income_raw, '$', '')) AS DECIMAL(18,2)) IS NOT NULL))
FROM movies
UNION ALL
SELECT 'movies', 'cast_raw', count(*), count(*) FILTER (WHERE cast_raw IS NULL), count(*) FILTER (WHERE cast_raw = '')
FROM movies
UNION ALL
SELECT 'ratings', 'rating', count(*), count(*) FILTER (WHERE rating IS NULL),
       count(*) FILTER (WHERE rating IS NOT NULL AND NOT coalesce(TRY_CAST(trim(rating) AS DECIMAL(38,18)) BETWEEN 1 AND 10, false))
FROM ratings
UNION ALL
SELECT 'people', 'person_id', count(*), count(*) FILTER (WHERE person_id IS NULL),
       count(*) FILTER (WHERE person_id IS NOT NULL AND NOT (length(person_id) > 2 AND starts_with(person_id, 'nm')))
FROM people
UNION ALL
SELECT 'credits', 'person_id', count(*), count(*) FILTER (WHERE c.person_id IS NULL),
       count(*) FILTER (WHERE c.person_id IS NOT NULL AND v.person_id IS NULL)
FROM credits c LEFT JOIN valid_people v ON v.person_id = c.person_id
