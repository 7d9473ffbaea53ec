-- Groups of history rows equal in all columns but id.
SELECT min(id) AS keep_id, account_id, checked_at, count(*) AS copies
FROM profile_snapshots
GROUP BY account_id, follower_count, profile_pic_url, full_name, biography, checked_at
HAVING count(*) >= 2
