-- Responses fetched before their sweep started.
WITH d AS (SELECT DISTINCT request_id, sweep_id, fetched_at FROM fetch_responses)
SELECT d.request_id, d.sweep_id, d.fetched_at, r.started_at,
       date_diff('microsecond', d.fetched_at, r.started_at) / 1000000.0::DOUBLE AS lag_seconds
FROM d JOIN sweep_runs r ON r.sweep_id = d.sweep_id WHERE d.fetched_at < r.started_at
