-- Per logged sweep: duration, crash flag and landed volume.
WITH d AS (SELECT DISTINCT request_id, sweep_id, http_status FROM fetch_responses),
l AS (SELECT sweep_id, count(*) AS n, count(*) FILTER (WHERE http_status IS NULL) AS nf FROM d GROUP BY sweep_id)
SELECT r.sweep_id, r.trigger_kind, r.started_at, r.finished_at IS NULL AS crashed,
       date_diff('microsecond', r.started_at, r.finished_at) / 60000000.0::DOUBLE AS duration_minutes,
       coalesce(l.n, 0) AS n_responses, coalesce(l.nf, 0) AS n_transport_failures
FROM sweep_runs r LEFT JOIN l ON l.sweep_id = r.sweep_id
