-- The twenty most requested names, counted exactly.
WITH c AS (SELECT username, count(*) AS n_estimate FROM (SELECT DISTINCT request_id, username FROM fetch_responses) GROUP BY username)
SELECT CAST(row_number() OVER (ORDER BY n_estimate DESC, username) AS INTEGER) AS rank, username, n_estimate
FROM c ORDER BY rank LIMIT 20
