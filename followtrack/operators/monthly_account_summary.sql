-- Per account and month: points, low, high and closing count.
WITH p AS (
  SELECT *, CAST(date_trunc('month', checked_at) AS DATE) AS month FROM profile_snapshots
  WHERE account_id IS NOT NULL AND checked_at IS NOT NULL AND follower_count IS NOT NULL
)
SELECT account_id, month, count(*) OVER w AS n_points, min(follower_count) OVER w AS min_count,
       max(follower_count) OVER w AS max_count, follower_count AS last_count
FROM p WINDOW w AS (PARTITION BY account_id, month)
QUALIFY row_number() OVER (PARTITION BY account_id, month ORDER BY checked_at DESC, id DESC) = 1
