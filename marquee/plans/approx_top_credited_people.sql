-- People holding at least half a percent of all credit rows, with their exact credit counts.
WITH c AS (SELECT person_id, count(*) AS n FROM credits GROUP BY person_id)
SELECT person_id, CAST(n AS BIGINT) AS n_credits FROM c WHERE n >= 0.005 * (SELECT sum(n) FROM c)
