-- Active accounts ranked by the follower count of their latest row.
WITH latest AS (
  SELECT * FROM profile_snapshots
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY checked_at DESC NULLS FIRST, id DESC) = 1
), joined AS (
  SELECT a.id AS account_id, a.username, l.follower_count, l.profile_pic_url, l.full_name,
         l.biography, l.checked_at
  FROM accounts a JOIN latest l ON l.account_id = a.id
  WHERE a.status = 'active'
)
SELECT row_number() OVER (ORDER BY follower_count DESC NULLS FIRST, username ASC, account_id ASC) AS position,
       account_id, username, follower_count, profile_pic_url, full_name, biography, checked_at
FROM joined
