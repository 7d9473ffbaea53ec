-- Per Monday-based week, the ten active accounts with the largest growth in it.
WITH p AS (
  SELECT *, CAST(date_trunc('week', checked_at) AS DATE) AS week_start FROM profile_snapshots
  WHERE account_id IS NOT NULL AND checked_at IS NOT NULL AND follower_count IS NOT NULL
), r AS (
  SELECT week_start, account_id, follower_count,
         row_number() OVER (PARTITION BY week_start, account_id ORDER BY checked_at, id) AS rf,
         row_number() OVER (PARTITION BY week_start, account_id ORDER BY checked_at DESC, id DESC) AS rl,
         count(*) OVER (PARTITION BY week_start, account_id) AS n
  FROM p
), g AS (
  SELECT f.week_start, f.account_id, l.follower_count - f.follower_count AS growth
  FROM r f JOIN r l ON f.week_start = l.week_start AND f.account_id = l.account_id AND f.rf = 1 AND l.rl = 1
  WHERE f.n >= 2
)
SELECT week_start, CAST(rank AS INTEGER) AS rank, account_id, username, growth FROM (
  SELECT g.*, a.username, row_number() OVER (PARTITION BY g.week_start ORDER BY g.growth DESC, a.username, g.account_id) AS rank
  FROM g JOIN accounts a ON a.id = g.account_id WHERE a.status = 'active'
) WHERE rank <= 10
