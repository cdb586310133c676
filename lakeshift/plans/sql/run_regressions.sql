-- Objects whose step succeeded in one run and failed in the next run touching them.
WITH rs AS (SELECT run_id, min(start_time) AS run_start FROM audit_log GROUP BY run_id),
o AS (
  SELECT process_name, object_name, run_id,
         arg_max(status, (audit_time, CASE WHEN status = 'FAILED' THEN 1 ELSE 0 END, coalesce(error_message, ''))) AS status,
         arg_max(error_message, (audit_time, CASE WHEN status = 'FAILED' THEN 1 ELSE 0 END, coalesce(error_message, ''))) AS error_message
  FROM audit_log GROUP BY ALL),
q AS (
  SELECT o.*, lag(run_id) OVER w AS previous_run, lag(status) OVER w AS previous_status
  FROM o JOIN rs USING (run_id)
  WINDOW w AS (PARTITION BY process_name, object_name ORDER BY run_start, run_id))
SELECT process_name, object_name, previous_run, run_id AS failed_run, error_message
FROM q WHERE previous_status = 'SUCCESS' AND status = 'FAILED'
