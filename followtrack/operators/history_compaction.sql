-- Runs of unchanged observations collapsed to their first row.
WITH o AS (
  SELECT *, row_number() OVER w AS pos,
         lag(follower_count) OVER w AS p1, lag(profile_pic_url) OVER w AS p2,
         lag(full_name) OVER w AS p3, lag(biography) OVER w AS p4
  FROM profile_snapshots
  WINDOW w AS (PARTITION BY account_id ORDER BY checked_at ASC NULLS LAST, id)
), k AS (
  SELECT *, CASE WHEN pos = 1 OR follower_count IS DISTINCT FROM p1 OR profile_pic_url IS DISTINCT FROM p2
                   OR full_name IS DISTINCT FROM p3 OR biography IS DISTINCT FROM p4 THEN 1 ELSE 0 END AS keep
  FROM o
), g AS (
  SELECT *, sum(keep) OVER (PARTITION BY account_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run FROM k
)
SELECT id, account_id, follower_count, profile_pic_url, full_name, biography, checked_at,
       count(*) OVER (PARTITION BY account_id, run) - 1 AS n_collapsed
FROM g QUALIFY keep = 1
