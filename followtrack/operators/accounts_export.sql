-- The registry as JSON objects, newest first; times as ISO text without a zone.
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS position,
       json_object('id', id, 'username', username, 'status', status, 'created_at',
                   regexp_replace(strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f'), '\.000000$', ''))::VARCHAR AS json
FROM accounts
