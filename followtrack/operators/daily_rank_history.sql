-- The leaderboard as it stood at the end of every day of the history.
WITH timed AS (SELECT * FROM profile_snapshots WHERE checked_at IS NOT NULL),
cal AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(
    (SELECT min(CAST(checked_at AS DATE)) FROM timed)::TIMESTAMP,
    (SELECT max(CAST(checked_at AS DATE)) FROM timed)::TIMESTAMP, INTERVAL 1 DAY) t(d)
), as_of_rows AS (
  SELECT c.day, r.account_id, r.follower_count
  FROM cal c JOIN timed r ON r.account_id IS NOT NULL AND r.checked_at < c.day + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY c.day, r.account_id ORDER BY r.checked_at DESC, r.id DESC) = 1
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY follower_count DESC NULLS FIRST, a.username, x.account_id) AS rank,
       x.account_id, a.username, x.follower_count
FROM as_of_rows x JOIN accounts a ON a.id = x.account_id WHERE a.status = 'active'
