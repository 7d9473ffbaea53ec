-- Accounts a sweep collects: status exactly 'active'.
SELECT id, username FROM accounts WHERE status = 'active'
