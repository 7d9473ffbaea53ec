-- History rows whose account is gone.
SELECT s.id, s.account_id, s.follower_count, s.profile_pic_url, s.full_name, s.biography, s.checked_at
FROM profile_snapshots s
WHERE s.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = s.account_id)
