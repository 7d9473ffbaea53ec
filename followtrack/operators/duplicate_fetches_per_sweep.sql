-- Names requested more than once within one sweep.
SELECT sweep_id, username, count(DISTINCT request_id) AS n_requests
FROM fetch_responses GROUP BY sweep_id, username HAVING count(DISTINCT request_id) > 1
