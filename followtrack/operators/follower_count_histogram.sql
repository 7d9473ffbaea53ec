-- Leaderboard accounts per order of magnitude of their latest count.
WITH latest AS (
  SELECT * FROM profile_snapshots
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY checked_at DESC NULLS FIRST, id DESC) = 1
), lb AS (
  SELECT l.follower_count FROM accounts a JOIN latest l ON l.account_id = a.id WHERE a.status = 'active'
)
SELECT CAST(CASE WHEN follower_count >= 1 THEN length(CAST(follower_count AS VARCHAR)) - 1
                 WHEN follower_count <= 0 THEN -1 END AS INTEGER) AS bucket, count(*) AS n
FROM lb GROUP BY 1
