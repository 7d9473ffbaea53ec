-- One row per (history row, broken rule).
SELECT id, account_id, 'null_account_id' AS reason FROM profile_snapshots WHERE account_id IS NULL
UNION ALL
SELECT id, account_id, 'orphan_account' FROM profile_snapshots s
WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = s.account_id)
UNION ALL SELECT id, account_id, 'full_name_too_long' FROM profile_snapshots WHERE length(full_name) > 255
UNION ALL SELECT id, account_id, 'null_checked_at' FROM profile_snapshots WHERE checked_at IS NULL
