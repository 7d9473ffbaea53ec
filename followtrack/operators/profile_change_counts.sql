-- Per account: observations, changes of name, biography and picture, and the latest change time.
WITH changes AS (
WITH o AS (
  SELECT account_id, id, checked_at, full_name, biography, profile_pic_url, row_number() OVER w AS pos,
         lag(full_name) OVER w AS p_full_name, lag(biography) OVER w AS p_biography,
         lag(profile_pic_url) OVER w AS p_profile_pic_url
  FROM profile_snapshots WHERE account_id IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY checked_at ASC NULLS LAST, id)
)
SELECT account_id, id, checked_at, 'full_name' AS field, p_full_name AS old_value, full_name AS new_value
FROM o WHERE pos > 1 AND full_name IS DISTINCT FROM p_full_name
UNION ALL
SELECT account_id, id, checked_at, 'biography', p_biography, biography
FROM o WHERE pos > 1 AND biography IS DISTINCT FROM p_biography
UNION ALL
SELECT account_id, id, checked_at, 'profile_pic_url', p_profile_pic_url, profile_pic_url
FROM o WHERE pos > 1 AND profile_pic_url IS DISTINCT FROM p_profile_pic_url
), observed AS (
  SELECT account_id, count(*) AS n_snapshots FROM profile_snapshots WHERE account_id IS NOT NULL GROUP BY account_id
), per AS (
  SELECT account_id, count(*) FILTER (WHERE field = 'full_name') AS name_changes,
         count(*) FILTER (WHERE field = 'biography') AS biography_changes,
         count(*) FILTER (WHERE field = 'profile_pic_url') AS picture_changes,
         max(checked_at) AS last_change_at
  FROM changes GROUP BY account_id
)
SELECT o.account_id, o.n_snapshots, coalesce(p.name_changes, 0) AS name_changes,
       coalesce(p.biography_changes, 0) AS biography_changes, coalesce(p.picture_changes, 0) AS picture_changes,
       p.last_change_at
FROM observed o LEFT JOIN per p ON p.account_id = o.account_id
