-- One row per listing row and billed name, with its position.
SELECT title_id, CAST(generate_subscripts(names, 1) AS INTEGER) AS position, unnest(names) AS name
FROM (SELECT title_id, string_split(cast_raw, ', ') AS names FROM movies WHERE cast_raw <> '')
