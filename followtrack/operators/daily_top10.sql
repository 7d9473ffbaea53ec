-- Per day, the ten active accounts with the highest count observed that day.
WITH s AS (
  SELECT account_id, day, follower_count FROM (
    SELECT account_id, CAST(checked_at AS DATE) AS day, follower_count,
           row_number() OVER (PARTITION BY account_id, CAST(checked_at AS DATE) ORDER BY checked_at DESC, id DESC) AS rn
    FROM profile_snapshots
    WHERE account_id IS NOT NULL AND checked_at IS NOT NULL AND follower_count IS NOT NULL
  ) WHERE rn = 1
)
SELECT day, CAST(rank AS INTEGER) AS rank, account_id, username, follower_count FROM (
  SELECT s.*, a.username, row_number() OVER (PARTITION BY s.day ORDER BY s.follower_count DESC, a.username, s.account_id) AS rank
  FROM s JOIN accounts a ON a.id = s.account_id WHERE a.status = 'active'
) WHERE rank <= 10
