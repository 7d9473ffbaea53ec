-- Per day: responses and distinct requested names (counted exactly, within any bound).
WITH d AS (SELECT DISTINCT request_id, username, fetched_at FROM fetch_responses)
SELECT CAST(fetched_at AS DATE) AS day, count(*) AS n_responses, count(DISTINCT username) AS n_usernames
FROM d GROUP BY 1
