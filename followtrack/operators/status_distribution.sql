-- Accounts per raw status value.
SELECT status, count(*) AS n, coalesce(status = 'active', false) AS tracked FROM accounts GROUP BY status
