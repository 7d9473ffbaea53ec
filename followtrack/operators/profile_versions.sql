-- Validity intervals of each run of equal name, biography and picture.
WITH o AS (
  SELECT *, row_number() OVER w AS pos,
         lag(full_name) OVER w AS p1, lag(biography) OVER w AS p2, lag(profile_pic_url) OVER w AS p3
  FROM profile_snapshots WHERE account_id IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY checked_at ASC NULLS LAST, id)
), k AS (
  SELECT *, CASE WHEN pos = 1 OR full_name IS DISTINCT FROM p1 OR biography IS DISTINCT FROM p2
                   OR profile_pic_url IS DISTINCT FROM p3 THEN 1 ELSE 0 END AS keep
  FROM o
), g AS (
  SELECT *, sum(keep) OVER (PARTITION BY account_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run,
         count(*) OVER (PARTITION BY account_id) AS total
  FROM k
), s AS (
  SELECT account_id, run, id, checked_at, pos, full_name, biography, profile_pic_url, total,
         lead(checked_at) OVER (PARTITION BY account_id ORDER BY pos) AS next_at,
         lead(pos) OVER (PARTITION BY account_id ORDER BY pos) AS next_pos
  FROM g WHERE keep = 1
)
SELECT account_id, CAST(run AS INTEGER) AS version, id AS first_id, checked_at AS valid_from,
       next_at AS valid_to, coalesce(next_pos, total + 1) - pos AS n_snapshots,
       full_name, biography, profile_pic_url
FROM s
