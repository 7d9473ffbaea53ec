-- Change between consecutive observed days.
WITH s AS (
  SELECT account_id, day, follower_count FROM (
    SELECT account_id, CAST(checked_at AS DATE) AS day, follower_count,
           row_number() OVER (PARTITION BY account_id, CAST(checked_at AS DATE) ORDER BY checked_at DESC, id DESC) AS rn
    FROM profile_snapshots
    WHERE account_id IS NOT NULL AND checked_at IS NOT NULL AND follower_count IS NOT NULL
  ) WHERE rn = 1
), c AS (
  SELECT account_id, day, lag(day) OVER w AS prev_day, follower_count, lag(follower_count) OVER w AS prev_count
  FROM s WINDOW w AS (PARTITION BY account_id ORDER BY day)
)
SELECT account_id, day, prev_day, follower_count, prev_count, follower_count - prev_count AS change,
       CAST(date_diff('day', prev_day, day) AS INTEGER) AS days_between
FROM c WHERE prev_day IS NOT NULL
