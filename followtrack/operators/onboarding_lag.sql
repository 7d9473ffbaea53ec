-- Wait between registration and the first observation at or after it.
SELECT a.id, a.username, a.created_at, min(s.checked_at) AS first_checked_at,
       date_diff('microsecond', a.created_at, min(s.checked_at)) / 3600000000.0::DOUBLE AS lag_hours
FROM accounts a LEFT JOIN profile_snapshots s ON s.account_id = a.id AND s.checked_at >= a.created_at
WHERE a.status = 'active' AND a.created_at IS NOT NULL
GROUP BY a.id, a.username, a.created_at
