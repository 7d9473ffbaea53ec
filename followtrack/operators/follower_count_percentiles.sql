-- Nearest-rank percentiles of the leaderboard's latest counts.
WITH latest AS (
  SELECT * FROM profile_snapshots
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY checked_at DESC NULLS FIRST, id DESC) = 1
), lb AS (
  SELECT l.follower_count FROM accounts a JOIN latest l ON l.account_id = a.id WHERE a.status = 'active'
)
, v AS (SELECT follower_count AS c, row_number() OVER (ORDER BY follower_count) AS rn FROM lb WHERE follower_count IS NOT NULL),
n AS (SELECT count(*) AS n FROM v)
SELECT n.n,
       (SELECT c FROM v WHERE rn = CAST(ceil(0.5 * n.n) AS BIGINT)) AS p50,
       (SELECT c FROM v WHERE rn = CAST(ceil(0.9 * n.n) AS BIGINT)) AS p90,
       (SELECT c FROM v WHERE rn = CAST(ceil(0.99 * n.n) AS BIGINT)) AS p99,
       (SELECT min(c) FROM v) AS min_count, (SELECT max(c) FROM v) AS max_count
FROM n
