-- Registry rows breaking a limit or sharing their exact username.
WITH shared AS (SELECT username FROM accounts GROUP BY username HAVING count(*) > 1)
SELECT id, username, 'duplicate_username' AS reason FROM accounts WHERE username IN (SELECT username FROM shared)
UNION ALL SELECT id, username, 'username_too_long' FROM accounts WHERE length(username) > 255
UNION ALL SELECT id, username, 'status_too_long' FROM accounts WHERE length(status) > 50
UNION ALL SELECT id, username, 'username_blank' FROM accounts WHERE regexp_matches(username, '^\s*$')
