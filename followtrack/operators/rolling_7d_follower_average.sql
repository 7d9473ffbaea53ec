-- Trailing seven-day mean over observed days.
WITH s AS (
  SELECT account_id, day, follower_count FROM (
    SELECT account_id, CAST(checked_at AS DATE) AS day, follower_count,
           row_number() OVER (PARTITION BY account_id, CAST(checked_at AS DATE) ORDER BY checked_at DESC, id DESC) AS rn
    FROM profile_snapshots
    WHERE account_id IS NOT NULL AND checked_at IS NOT NULL AND follower_count IS NOT NULL
  ) WHERE rn = 1
)
SELECT account_id, day, follower_count, count(*) OVER w AS n_days, avg(follower_count) OVER w AS avg_7d
FROM s WINDOW w AS (PARTITION BY account_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
