-- Responses per day and HTTP status.
WITH d AS (SELECT DISTINCT request_id, http_status, fetched_at FROM fetch_responses)
SELECT CAST(fetched_at AS DATE) AS day, http_status, count(*) AS n FROM d GROUP BY 1, 2
