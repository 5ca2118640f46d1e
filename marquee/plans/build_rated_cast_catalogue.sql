-- Rated recent US films with their casts: every listing row paired with every parsable rating.
SELECT m.title_id, m.cast_raw,
       CASE WHEN m.cast_raw IS NULL OR m.cast_raw = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(m.cast_raw, ', ') END AS cast_names,
       TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) AS rating
FROM movies m JOIN ratings r ON r.title_id = m.title_id
WHERE contains(m.country, 'USA') AND regexp_full_match(trim(m.year_raw), '[0-9]{4}')
  AND TRY_CAST(trim(m.year_raw) AS INTEGER) >= 2000 AND TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) IS NOT NULL
