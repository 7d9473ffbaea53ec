-- Per delete request: removed or not, and the history rows removed with it.
WITH r AS (
  SELECT request_id, username, row_number() OVER (PARTITION BY username ORDER BY requested_at, request_id) AS i
  FROM delete_requests
), a AS (
  SELECT id, username, row_number() OVER (PARTITION BY username ORDER BY id) AS i
  FROM accounts WHERE username IN (SELECT username FROM delete_requests)
), m AS (
  SELECT r.request_id, r.username, a.id AS account_id FROM r LEFT JOIN a ON a.username = r.username AND a.i = r.i
)
SELECT m.request_id, m.username, CASE WHEN m.account_id IS NULL THEN 'not_found' ELSE 'deleted' END AS outcome,
       m.account_id, (SELECT count(*) FROM profile_snapshots s WHERE s.account_id = m.account_id) AS snapshots_deleted
FROM m
