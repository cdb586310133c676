-- Per run and process: object counts by status and timing over distinct events.
WITH e AS (SELECT DISTINCT * FROM audit_log)
SELECT run_id, process_name,
       CAST(count(*) FILTER (WHERE status <> 'SKIPPED') AS BIGINT) AS processed_count,
       CAST(count(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS success_count,
       CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed_count,
       CAST(count(*) FILTER (WHERE status = 'SKIPPED') AS BIGINT) AS skipped_count,
       min(start_time) AS start_time, max(audit_time) AS end_time,
       (epoch_us(max(audit_time)) - epoch_us(min(start_time))) / 1000000.0 AS duration_seconds
FROM e GROUP BY run_id, process_name
