-- Distinct failed audit events per one-hour window and phase.
WITH e AS (SELECT DISTINCT * FROM audit_log WHERE status = 'FAILED')
SELECT time_bucket(INTERVAL 1 HOUR, audit_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, audit_time) + INTERVAL 1 HOUR AS window_end,
       migration_phase, CAST(count(*) AS BIGINT) AS failed_events,
       CAST(count(DISTINCT object_name) AS BIGINT) AS failed_objects
FROM e GROUP BY ALL
