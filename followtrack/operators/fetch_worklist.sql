-- One collector request per active account, for the default task name.
SELECT id, username, json_object('target', 'profile_lookup', 'query', username)::VARCHAR AS payload
FROM accounts WHERE status = 'active'
