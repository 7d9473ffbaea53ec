-- The registry left after the delete requests.
WITH r AS (
  SELECT request_id, username, row_number() OVER (PARTITION BY username ORDER BY requested_at, request_id) AS i
  FROM delete_requests
), a AS (
  SELECT id, username, row_number() OVER (PARTITION BY username ORDER BY id) AS i
  FROM accounts WHERE username IN (SELECT username FROM delete_requests)
), m AS (
  SELECT r.request_id, r.username, a.id AS account_id FROM r LEFT JOIN a ON a.username = r.username AND a.i = r.i
)
SELECT id, username, status, created_at FROM accounts
WHERE id NOT IN (SELECT account_id FROM m WHERE account_id IS NOT NULL)
