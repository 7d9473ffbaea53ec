-- The leaderboard as JSON objects in rank order; nulls kept, times as ISO text.
WITH latest AS (
  SELECT * FROM profile_snapshots
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY checked_at DESC NULLS FIRST, id DESC) = 1
), joined AS (
  SELECT a.id AS account_id, a.username, l.follower_count, l.profile_pic_url, l.full_name,
         l.biography, l.checked_at
  FROM accounts a JOIN latest l ON l.account_id = a.id
  WHERE a.status = 'active'
)
SELECT row_number() OVER (ORDER BY follower_count DESC NULLS FIRST, username, account_id) AS position,
       json_object('username', username, 'follower_count', follower_count, 'profile_pic_url', profile_pic_url,
                   'full_name', full_name, 'biography', biography, 'checked_at',
                   regexp_replace(strftime(checked_at, '%Y-%m-%dT%H:%M:%S.%f'), '\.000000$', ''))::VARCHAR AS json
FROM joined
