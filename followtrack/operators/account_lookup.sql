-- Requested names resolved to registry ids by exact text.
SELECT r.request_id, r.username, a.id AS account_id, a.status
FROM delete_requests r LEFT JOIN accounts a ON a.username = r.username
