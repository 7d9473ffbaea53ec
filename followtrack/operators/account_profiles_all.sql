-- Every account with its latest profile, if any.
WITH latest AS (
  SELECT * FROM profile_snapshots WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY checked_at DESC NULLS FIRST, id DESC) = 1
)
SELECT a.id, a.username, a.status, l.id IS NOT NULL AS has_history, l.follower_count,
       l.profile_pic_url, l.full_name, l.biography, l.checked_at
FROM accounts a LEFT JOIN latest l ON l.account_id = a.id
