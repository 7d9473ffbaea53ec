-- request_ids delivered more than once.
SELECT request_id, count(*) AS copies FROM fetch_responses GROUP BY request_id HAVING count(*) > 1
