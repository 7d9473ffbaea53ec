-- Every account, newest first.
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS position,
       id, username, status, created_at
FROM accounts
