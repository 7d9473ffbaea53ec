-- Observation history summary per account.
SELECT account_id, count(*) AS n_snapshots, count(*) FILTER (WHERE follower_count IS NULL) AS n_null_counts,
       min(checked_at) AS first_checked_at, max(checked_at) AS last_checked_at,
       count(DISTINCT CAST(checked_at AS DATE)) AS n_days,
       min(follower_count) AS min_count, max(follower_count) AS max_count
FROM profile_snapshots WHERE account_id IS NOT NULL GROUP BY account_id
