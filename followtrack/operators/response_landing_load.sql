-- One row per request_id of the landed responses (copies are identical).
SELECT DISTINCT request_id, sweep_id, username, http_status, body, fetched_at FROM fetch_responses
