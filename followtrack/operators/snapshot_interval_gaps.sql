-- Consecutive observations more than 24 hours apart.
WITH t AS (
  SELECT account_id, checked_at,
         lag(checked_at) OVER (PARTITION BY account_id ORDER BY checked_at, id) AS prev
  FROM profile_snapshots WHERE account_id IS NOT NULL AND checked_at IS NOT NULL
)
SELECT account_id, prev AS gap_start, checked_at AS gap_end,
       date_diff('microsecond', prev, checked_at) / 3600000000.0::DOUBLE AS gap_hours
FROM t WHERE prev IS NOT NULL AND date_diff('microsecond', prev, checked_at) > 86400000000
