-- Growth between each account's first and last point over the whole history.
WITH p AS (
  SELECT * FROM profile_snapshots
  WHERE account_id IS NOT NULL AND checked_at IS NOT NULL AND follower_count IS NOT NULL
), r AS (
  SELECT account_id, checked_at, id, follower_count,
         row_number() OVER (PARTITION BY account_id ORDER BY checked_at, id) AS rf,
         row_number() OVER (PARTITION BY account_id ORDER BY checked_at DESC, id DESC) AS rl,
         count(*) OVER (PARTITION BY account_id) AS n
  FROM p
), g AS (
  SELECT f.account_id, f.checked_at AS first_at, f.follower_count AS first_count, l.checked_at AS last_at,
         l.follower_count AS last_count, l.follower_count - f.follower_count AS growth, f.n AS n_points
  FROM r f JOIN r l ON f.account_id = l.account_id AND f.rf = 1 AND l.rl = 1
)
SELECT * FROM g
