-- Consecutive points losing at least 10% of a positive count.
WITH p AS (
  SELECT account_id, id, checked_at, follower_count,
         lag(follower_count) OVER w AS prev_count, lag(id) OVER w AS prev_id
  FROM profile_snapshots
  WHERE account_id IS NOT NULL AND checked_at IS NOT NULL AND follower_count IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY checked_at, id)
)
SELECT account_id, id, prev_id, prev_count, follower_count, checked_at,
       100.0::DOUBLE * ((prev_count - follower_count)::DOUBLE / prev_count) AS drop_pct
FROM p
WHERE prev_count > 0 AND (prev_count - follower_count)::DOUBLE / prev_count >= 0.1::DOUBLE
