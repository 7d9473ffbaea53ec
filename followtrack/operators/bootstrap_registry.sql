-- An existing registry is returned as it is.
SELECT id, username, status, created_at FROM accounts
