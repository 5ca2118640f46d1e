-- One-row profile of the film listing.
WITH m AS (
    SELECT title_id,
           coalesce(contains(country, 'USA'), false) AS us,
           coalesce(contains(country, 'USA'), false)
               AND coalesce(regexp_full_match(trim(year_raw), '[0-9]{4}') AND TRY_CAST(trim(year_raw) AS INTEGER) >= 2000, false) AS recent,
           CASE WHEN contains(budget_raw, '$') THEN TRY_CAST(trim(replace(budget_raw, '$', '')) AS DECIMAL(18,2)) END AS budget,
           TRY_CAST(trim(score) AS DECIMAL(3,1)) AS score
    FROM movies
),
cat AS (
    SELECT count(*) AS n FROM m JOIN ratings r ON r.title_id = m.title_id
    WHERE m.recent AND TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT title_id) AS BIGINT) AS n_titles,
       CAST(count(*) FILTER (WHERE us) AS BIGINT) AS n_us, CAST(count(*) FILTER (WHERE recent) AS BIGINT) AS n_recent_us,
       CAST(count(budget) FILTER (WHERE recent) AS BIGINT) AS n_dollar_budget,
       CAST(sum(budget) FILTER (WHERE recent) AS DOUBLE) / CAST(count(budget) FILTER (WHERE recent) AS DOUBLE) AS mean_budget,
       CAST(sum(score) FILTER (WHERE recent) AS DOUBLE) / CAST(count(score) FILTER (WHERE recent) AS DOUBLE) AS mean_score,
       CAST(any_value((SELECT n FROM cat)) AS BIGINT) AS n_catalogue
FROM m
