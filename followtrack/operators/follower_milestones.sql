-- Earliest crossing of each round threshold.
WITH p AS (
  SELECT account_id, id, checked_at, follower_count,
         lag(follower_count) OVER w AS prev_count, lag(id) OVER w AS prev_id
  FROM profile_snapshots
  WHERE account_id IS NOT NULL AND checked_at IS NOT NULL AND follower_count IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY checked_at, id)
)
, c AS (
  SELECT p.*, t.threshold FROM p
  JOIN (VALUES (1000), (10000), (100000), (1000000), (10000000)) t(threshold)
    ON p.prev_count IS NOT NULL AND p.follower_count >= t.threshold AND p.prev_count < t.threshold
)
SELECT account_id, CAST(threshold AS BIGINT) AS threshold, id AS snapshot_id, checked_at AS crossed_at, follower_count
FROM c QUALIFY row_number() OVER (PARTITION BY account_id, threshold ORDER BY checked_at, id) = 1
