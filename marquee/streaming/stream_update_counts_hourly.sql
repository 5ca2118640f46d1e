-- Updates per hour of change time, on time and late (arrived more than six hours after).
WITH u AS (SELECT DISTINCT update_id, title_id, updated_at, received_at FROM rating_updates),
f AS (
    SELECT date_trunc('hour', updated_at) AS hour, title_id,
           received_at > updated_at + INTERVAL 6 HOUR AS late
    FROM u
)
SELECT hour, CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS n_on_time,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS n_late,
       CAST(count(DISTINCT title_id) FILTER (WHERE NOT late) AS BIGINT) AS n_titles
FROM f GROUP BY hour
