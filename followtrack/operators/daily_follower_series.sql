-- One count per account and day: the day's last point.
SELECT account_id, day, follower_count, n_points FROM (
  SELECT account_id, CAST(checked_at AS DATE) AS day, follower_count,
         count(*) OVER (PARTITION BY account_id, CAST(checked_at AS DATE)) AS n_points,
         row_number() OVER (PARTITION BY account_id, CAST(checked_at AS DATE) ORDER BY checked_at DESC, id DESC) AS rn
  FROM profile_snapshots
  WHERE account_id IS NOT NULL AND checked_at IS NOT NULL AND follower_count IS NOT NULL
) WHERE rn = 1
