-- Active accounts never checked, of unknown age, or older than 48 hours before the newest row.
WITH latest AS (
  SELECT * FROM profile_snapshots WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY checked_at DESC NULLS FIRST, id DESC) = 1
), cutoff AS (SELECT max(checked_at) - INTERVAL 48 HOUR AS t FROM profile_snapshots),
x AS (
  SELECT a.id, a.username, l.checked_at,
         CASE WHEN l.id IS NULL THEN 'never_checked'
              WHEN l.checked_at IS NULL THEN 'unknown_age'
              WHEN l.checked_at < (SELECT t FROM cutoff) THEN 'stale' END AS reason
  FROM accounts a LEFT JOIN latest l ON l.account_id = a.id
  WHERE a.status = 'active'
)
SELECT id, username, CASE WHEN reason = 'stale' THEN checked_at END AS last_checked_at, reason
FROM x WHERE reason IS NOT NULL
