-- Followers of all active accounts on every date, and where the change came from.
WITH s AS (
  SELECT p.account_id, CAST(p.checked_at AS DATE) AS day, arg_max(p.follower_count, (p.checked_at, p.id)) AS n
  FROM profile_snapshots p JOIN accounts a ON a.id = p.account_id AND a.status = 'active'
  WHERE p.checked_at IS NOT NULL AND p.follower_count IS NOT NULL
  GROUP BY 1, 2
), d AS (
  SELECT CAST(unnest(generate_series((SELECT min(day) FROM s), (SELECT max(day) FROM s), INTERVAL 1 DAY)) AS DATE) AS day
), held AS (
  SELECT d.day, s.account_id, arg_max(s.n, s.day) AS n, min(s.day) AS first_day,
         arg_max(s.n, s.day) FILTER (WHERE s.day < d.day) AS before
  FROM d JOIN s ON s.day <= d.day GROUP BY 1, 2
)
SELECT day, count(*) AS n_accounts, CAST(sum(n) AS BIGINT) AS total_followers,
       CAST(coalesce(sum(n) FILTER (WHERE first_day = day), 0) AS BIGINT) AS gained_new,
       CAST(coalesce(sum(n - before) FILTER (WHERE first_day < day), 0) AS BIGINT) AS gained_existing
FROM held GROUP BY day
