-- The typed film table: every listing row, malformed values as NULL.
SELECT title_id,
       CASE WHEN regexp_full_match(trim(year_raw), '[0-9]{4}') THEN TRY_CAST(trim(year_raw) AS INTEGER) END AS year,
       genre, country, cast_raw,
       CASE WHEN cast_raw IS NULL OR cast_raw = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(cast_raw, ', ') END AS cast_names,
       TRY_CAST(trim(score) AS DECIMAL(3,1)) AS score,
       CASE WHEN contains(budget_raw, '$') THEN TRY_CAST(trim(replace(budget_raw, '$', '')) AS DECIMAL(18,2)) END AS budget,
       CASE WHEN contains(income_raw, '$') THEN TRY_CAST(trim(replace(income_raw, '$', '')) AS DECIMAL(18,2)) END AS income,
       coalesce(contains(country, 'USA'), false) AS is_us
FROM movies
