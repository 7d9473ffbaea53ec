-- Each account's latest history row: NULL checked_at counts as latest, ties to the higher id.
SELECT id, account_id, follower_count, profile_pic_url, full_name, biography, checked_at
FROM profile_snapshots
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY checked_at DESC NULLS FIRST, id DESC) = 1
